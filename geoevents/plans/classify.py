"""Jobs around the event classifier: training, detection, scoring and monitoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoevents import schemas
from geoevents.functions.terms import ENGLISH_STOP_WORDS, NUM_FEATURES, with_terms
from geoevents.operators import classifier
from geoevents.plans.archive import ARCHIVE_FIELDS_SQL
from geoevents.plans.ingest import COLLECT_POSTS_SQL, CURRENT_POSTS_SQL
from geoevents.session import run_folder
from geoevents.sources import day_store, event_json, post_csv, tables
from geoevents.streaming import jobs
from geoevents.streaming.appended import appended_rows
from geoevents.streaming.runner import await_done

EVENT_COLUMNS = ["id", "time", "latitude", "longitude", "text", "prediction"]


def training_table(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_lines_table(spark, base, "training_posts").select("label", "text")


# Models trained in this session, by application, training files and parameters:
# jobs that score with the same model train and save it once.
_MODELS: dict[tuple, PipelineModel] = {}


def trained_model(spark: SparkSession, base: str, smoothing: float = 1.0,
                  num_features: int = NUM_FEATURES, fresh: bool = False) -> PipelineModel:
    """Train on the labelled posts, save the whole pipeline and load it back once.

    A model already trained in this application on the same training files, as
    they are now, and parameters is reused instead of being fitted again, unless
    ``fresh`` is set.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size").alias("file")
    files = tables.read_table(spark, base, "training_posts").select(file).distinct()
    state = files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, base, tuple(state), float(smoothing), num_features)
    if fresh or key not in _MODELS:
        model = classifier.train_classifier(training_table(spark, base), num_features, smoothing)
        path = f"{run_folder(spark, 'model')}/naive_bayes"
        classifier.model_save(model, path)
        _MODELS[key] = classifier.model_load(path)
    return _MODELS[key]


def train_from_csv(spark: SparkSession, csv_path: str, model_path: str, overwrite: bool = False,
                   smoothing: float = 1.0, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Train on headerless ``label;text`` CSV files and save the whole model.

    The files are read with a fixed schema; an existing model path is an
    error unless ``overwrite`` is set.
    """
    model = classifier.train_classifier(post_csv.labelled_csv_scan(spark, csv_path), num_features, smoothing)
    classifier.model_save(model, model_path, overwrite=overwrite)
    return classifier.model_load(model_path)


def train_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Fit the hashed-term Naive Bayes model; returns its parameters per (label, bucket)."""
    return classifier.model_table(spark, trained_model(spark, base, fresh=True))


def archive_posts(spark: SparkSession, base: str, keep: list[str] | None = None) -> DataFrame:
    """Captured posts from the CSV lines table, typed as the detector reads them."""
    return post_csv.posts_from_lines(tables.read_lines_table(spark, base, "post_lines"), keep)


def detect_events(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: classify captured posts as a stream and append events as JSON lines.

    The model is trained and loaded once before the stream starts; the
    captured CSV lines are read as a stream, parsed with a fixed schema,
    scored, class 0 dropped, and appended to a checkpointed JSON folder.
    Returns the events read back from that folder.
    """
    model = trained_model(spark, base)
    folder = run_folder(spark, "detect_events")
    out = f"{folder}/classified_data"
    lines = tables.lines_stream(spark, base, "post_lines")
    await_done(jobs.detect_events(post_csv.posts_from_lines(lines), model, out, f"{folder}/checkpoint"))
    return event_json.events_json_scan(spark, out)


def detect_events_batch(spark: SparkSession, base: str, model: PipelineModel | None = None) -> DataFrame:
    """The detector's rows computed in one batch over every captured line."""
    model = model or trained_model(spark, base)
    return classifier.detect_events(model, archive_posts(spark, base)).select(*EVENT_COLUMNS)


def detect_events_from_feed(spark: SparkSession, base: str) -> DataFrame:
    """Ingest and classification as one stream, from raw feed lines to event rows."""
    model = trained_model(spark, base)
    folder = run_folder(spark, "detect_from_feed")
    out = f"{folder}/classified_data"
    await_done(jobs.detect_events_from_feed(tables.raw_line_stream(spark, base), model, out,
                                            f"{folder}/checkpoint"))
    return event_json.events_json_scan(spark, out)


def score_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every captured post with its most likely class and that class's probability."""
    model = trained_model(spark, base)
    scored = classifier.predict(model, archive_posts(spark, base), with_probability=True)
    return scored.select("id", "time", "prediction", "probability")


def backfill_events_by_day(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Re-score the whole archive in batch and rewrite the event store partitioned by day.

    Every day with archived posts is replaced, also one that has no events left;
    a rerun leaves one copy and other days stay untouched.
    """
    out = out or f"{run_folder(spark, 'event_store')}/events"
    day = F.to_date("time").alias("day")
    day_store.replace_days(detect_events_batch(spark, base).withColumn("day", F.to_date("time")), archive_posts(spark, base).select(day), out)
    return day_store.read_days(spark, out, schemas.EVENT).select(*EVENT_COLUMNS, "day")


def preview_event_stream(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Print the first detected events of each batch as the captured lines stream in; returns what was shown."""
    model = trained_model(spark, base)
    folder = run_folder(spark, "event_preview")
    events = classifier.detect_events(model, post_csv.posts_from_lines(tables.lines_stream(spark, base, "post_lines")))
    await_done(jobs.preview_events(events.select(*EVENT_COLUMNS), f"{folder}/shown", f"{folder}/checkpoint", n))
    return appended_rows(spark, f"{folder}/shown")


def maintain_event_table(spark: SparkSession, base: str) -> DataFrame:
    """Keep one table of current events from the feed: deleted posts leave it and changed posts are classified anew."""
    model = trained_model(spark, base)
    folder = run_folder(spark, "event_table")
    await_done(jobs.maintain_events(tables.raw_line_stream(spark, base), model, f"{folder}/table", f"{folder}/checkpoint"))
    return jobs.event_table(spark, f"{folder}/table")


def top_terms_per_category(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The most frequent terms among detected events of each category."""
    events = with_terms(detect_events_batch(spark, base), "text", "terms")
    counts = (events.select("prediction", F.explode("terms").alias("term"))
              .groupBy("prediction", "term").agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy("prediction").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("prediction", F.col("rank").cast("int").alias("rank"), "term", "occurrences"))


def term_counts_by_label(spark: SparkSession, base: str) -> DataFrame:
    """How often each term occurs in each class's labelled posts (the training signal)."""
    rows = with_terms(training_table(spark, base).where(F.col("label").isNotNull()), "text", "terms")
    # One row per (post, distinct term) with the term's count in that post.
    per_row = rows.select("label", "terms", F.explode(F.array_distinct("terms")).alias("term")).select(
        "label", "term", F.size(F.filter("terms", lambda t: t == F.col("term"))).alias("n"))
    return (per_row.groupBy("label", "term")
            .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("rows")))


def prediction_mix_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily mix of predicted classes against the class shares the model was trained on."""
    scored = score_archive(spark, base).withColumn("day", F.to_date("time"))
    # Day totals come from the (day, class) counts, so the archive is scored once.
    per_day = (scored.groupBy("day", "prediction").agg(F.count(F.lit(1)).alias("posts"))
               .withColumn("_day_rows", F.sum("posts").over(Window.partitionBy("day"))))
    labelled = training_table(spark, base).where(F.col("label").isNotNull())
    priors = (labelled.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("prior_share", F.col("_n") / F.sum("_n").over(Window.partitionBy()))
              .select(F.col("label").cast("double").alias("_label"), "prior_share"))
    # One row per class; no hint: Spark broadcasts it after measuring its size.
    return (per_day.join(priors, per_day["prediction"] == priors["_label"], "left")
            .select("day", "prediction", "posts", (F.col("posts") / F.col("_day_rows")).alias("share"),
                    "prior_share"))


def train_toxicity_classifier(spark: SparkSession, base: str) -> DataFrame:
    """The same classifier fitted on documents labelled toxic or not."""
    docs = tables.read_table(spark, base, "documents").select("doc_id", "text")
    labels = tables.read_table(spark, base, "labels").select("doc_id", "toxic")
    rows = (docs.join(labels, "doc_id").where(F.col("toxic").isNotNull())
            .select(F.col("toxic").cast("bigint").alias("label"), "text"))
    return classifier.model_table(spark, classifier.train_classifier(rows))


SMOOTHINGS = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0)


def held_out_posts(parts: int = 5, seed: int = 7) -> Column:
    """One post in ``parts``, by a hash of its content, so that exact copies never straddle the split."""
    return F.pmod(F.xxhash64(F.lit(seed), F.coalesce("text", F.lit("")), "label"), F.lit(parts)) == 0


def smoothing_accuracy(spark: SparkSession, base: str, candidates=SMOOTHINGS) -> tuple[DataFrame, classifier.TermSums]:
    """Each candidate's accuracy on held-out posts, and the term sums of all labelled posts.

    The posts are summed up once; each candidate's model follows from the sums.
    """
    labelled = training_table(spark, base)
    train, test = classifier.term_sums(labelled, held_out_posts())
    scored = labelled.where(F.col("label").isNotNull() & held_out_posts())
    names = [f"correct_{k}" for k in range(len(candidates))]
    for name, smoothing in zip(names, candidates):
        scored = classifier.predict(train.model(float(smoothing)), scored).withColumnRenamed("prediction", name)
    counts = scored.agg(F.count("*").alias("held_out"), *[F.count(F.when(F.col(name) == F.col("label"), 1)).alias(name) for name in names])
    rows = counts.select("held_out", F.inline(F.array(*[
        F.struct(F.lit(float(smoothing)).alias("smoothing"), F.col(name).alias("correct")) for name, smoothing in zip(names, candidates)])))
    best = Window.orderBy(F.col("correct").desc(), F.col("smoothing").asc())
    return (rows.select("smoothing", "held_out", "correct", (F.col("correct") / F.col("held_out")).alias("accuracy"),
                        (F.row_number().over(best) == 1).alias("chosen")), train + test)


def tune_smoothing(spark: SparkSession, base: str, candidates=SMOOTHINGS) -> DataFrame:
    """Choose the smoothing that classifies held-out labelled posts best.

    Returns one row per candidate with held-out accuracy and a ``chosen`` flag
    on the best (ties to the smaller value).
    """
    return smoothing_accuracy(spark, base, candidates)[0]


def release_tuned_model(spark: SparkSession, base: str, models: str | None = None, candidates=SMOOTHINGS) -> DataFrame:
    """Save a model with the best smoothing beside the current one, and list the archived posts whose class it changes.

    The new model learns from all labelled posts and is saved in ``models``
    under its smoothing; an existing model there is an error.
    """
    accuracy, sums = smoothing_accuracy(spark, base, candidates)
    smoothing = accuracy.where("chosen").first()["smoothing"]
    path = f"{models or run_folder(spark, 'models')}/smoothing-{smoothing}"
    classifier.model_save(sums.model(smoothing), path)
    posts = archive_posts(spark, base, keep=["file_name", "line_no"])
    old = classifier.predict(trained_model(spark, base), posts).withColumnRenamed("prediction", "old_prediction")
    return (classifier.predict(classifier.model_load(path), old).withColumnRenamed("prediction", "new_prediction")
            .where("old_prediction != new_prediction").select("file_name", "line_no", "id", "old_prediction", "new_prediction"))


def stream_category_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Live counts of detected events per category and hour, from the captured lines as a stream."""
    model = trained_model(spark, base)
    folder = run_folder(spark, "category_counts")
    out = f"{folder}/counts"
    lines = tables.lines_stream(spark, base, "post_lines")
    events = classifier.detect_events(model, post_csv.posts_from_lines(lines))
    await_done(jobs.category_counts_hourly(events, out, f"{folder}/checkpoint"))
    return jobs.highest_counts(appended_rows(spark, out), ["prediction", "window_start"], "events")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).


def _mod32(x: str) -> str:
    return f"(({x}) % 4294967296)"


def _rotl32(x: str, r: int) -> str:
    return f"(((({x}) << {r}) % 4294967296) | (({x}) >> {32 - r}))"


def _mix32(k: str) -> str:
    return _mod32(f"{_rotl32(_mod32(f'({k}) * 3432918353'), 15)} * 461845907")


# Bucket of each distinct term of relation ``terms(term)``: MurmurHash3 x86
# 32-bit of the UTF-8 bytes with seed 42, read as signed, modulo 5000.
TERM_BUCKETS_SQL = f"""
SELECT term, CAST(((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 5000 + 5000) % 5000 AS INTEGER)
       AS bucket
FROM (
  SELECT term, xor(h, h >> 16) AS h FROM (
    SELECT term, {_mod32('xor(h, h >> 13) * 3266489909')} AS h FROM (
      SELECT term, {_mod32('xor(h, h >> 16) * 2246822507')} AS h FROM (
        SELECT term, xor(CASE WHEN len(tail) = 0 THEN h1 ELSE xor(h1, {_mix32('list_sum(tail)')}) END, n) AS h
        FROM (
          SELECT term, n, tail,
                 list_reduce(words, lambda acc, k: ({_mod32(_rotl32(f"xor(acc, {_mix32('k')})", 13) + ' * 5')}
                                                   + 3864292196) % 4294967296, CAST(42 AS HUGEINT)) AS h1
          FROM (
            SELECT term, len(bytes) AS n,
                   list_transform(range(len(bytes) // 4), lambda j: bytes[4 * j + 1] + bytes[4 * j + 2] * 256
                                  + bytes[4 * j + 3] * 65536 + bytes[4 * j + 4] * 16777216) AS words,
                   list_transform(range(len(bytes) % 4),
                                  lambda j: bytes[(len(bytes) // 4) * 4 + j + 1] * (1 << (8 * j))) AS tail
            FROM (
              SELECT term, list_transform(range(len(hx) // 2),
                                          lambda i: ('0x' || substr(hx, 2 * i + 1, 2))::HUGEINT) AS bytes
              FROM (SELECT DISTINCT term, hex(encode(term)) AS hx FROM terms))))))))
"""

STOP_WORDS_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

# Terms of relation ``docs(row_id, label, text)`` as the classifier makes them:
# lower case with Unicode special casing (capital I with dot above becomes i
# and a combining dot), split at each whitespace character with trailing empty
# tokens dropped ('' gives ['']), stop words removed.
DOC_TERMS_SQL = rf"""
SELECT row_id, label, unnest(terms) AS term FROM (
  SELECT row_id, label,
         list_filter(CASE WHEN t = '' THEN ['']
                          WHEN regexp_full_match(t, '[ \t\n\x0B\f\r]+') THEN []
                          ELSE string_split_regex(regexp_replace(t, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END,
                     lambda x: NOT list_contains({STOP_WORDS_SQL}, x)) AS terms
  FROM (SELECT row_id, label, lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))) AS t FROM docs))
"""


def naive_bayes_sql(labelled: str) -> str:
    """Model parameters per (label, bucket) for a ``SELECT label, text`` relation."""
    return f"""
WITH docs AS (SELECT row_number() OVER () AS row_id, label, text FROM ({labelled}) WHERE label IS NOT NULL),
doc_terms AS ({DOC_TERMS_SQL}),
terms AS (SELECT DISTINCT term FROM doc_terms),
buckets AS ({TERM_BUCKETS_SQL}),
counts AS (SELECT label, bucket, count(*) AS n FROM doc_terms JOIN buckets USING (term) GROUP BY ALL),
sums AS (SELECT label, sum(n) AS s FROM counts GROUP BY label),
labels AS (SELECT label, count(*) AS n_c FROM docs GROUP BY label),
totals AS (SELECT count(*) AS n, count(DISTINCT label) AS k FROM docs)
SELECT l.label, CAST(g.bucket AS INTEGER) AS bucket, ln(l.n_c + 1) - ln(t.n + t.k) AS log_prior,
       ln(coalesce(c.n, 0) + 1) - ln(coalesce(s.s, 0) + 5000) AS log_weight
FROM labels l CROSS JOIN range(5000) g(bucket) CROSS JOIN totals t
LEFT JOIN counts c ON c.label = l.label AND c.bucket = g.bucket
LEFT JOIN sums s ON s.label = l.label
"""


def naive_bayes_scores_sql(model: str, posts: str) -> str:
    """Prediction per post of ``posts(row_id, text, ...)`` under ``model`` (label, bucket, log_prior, log_weight)."""
    return f"""
WITH docs AS (SELECT row_id, NULL AS label, text FROM ({posts})),
doc_terms AS ({DOC_TERMS_SQL}),
terms AS (SELECT DISTINCT term FROM doc_terms),
buckets AS ({TERM_BUCKETS_SQL}),
m AS ({model}),
counts AS (SELECT row_id, bucket, count(*) AS n FROM doc_terms JOIN buckets USING (term) GROUP BY ALL),
scores AS (
  SELECT d.row_id, p.label, p.log_prior + coalesce(sum(c.n * m.log_weight), 0) AS score
  FROM docs d CROSS JOIN (SELECT DISTINCT label, log_prior FROM m) p
  LEFT JOIN counts c ON c.row_id = d.row_id
  LEFT JOIN m ON m.label = p.label AND m.bucket = c.bucket
  GROUP BY d.row_id, p.label, p.log_prior)
SELECT row_id, CAST(arg_max(label, (score, -label)) AS DOUBLE) AS prediction,
       1.0 / sum(exp(score - max_score)) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY row_id) AS max_score FROM scores)
GROUP BY row_id
"""


TRAIN_CLASSIFIER_SQL = naive_bayes_sql("SELECT label, text FROM training_posts")

TRAIN_TOXICITY_CLASSIFIER_SQL = naive_bayes_sql(
    "SELECT CAST(l.toxic AS BIGINT) AS label, d.text FROM documents d JOIN labels l USING (doc_id) "
    "WHERE l.toxic IS NOT NULL")

TERM_COUNTS_BY_LABEL_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS row_id, label, text FROM training_posts WHERE label IS NOT NULL),
doc_terms AS ({DOC_TERMS_SQL})
SELECT label, term, count(*) AS occurrences, count(DISTINCT row_id) AS rows FROM doc_terms GROUP BY ALL
"""




# Captured posts typed as the detector reads them, with a row key.
DETECTOR_POSTS_SQL = rf"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id,
       TRY_CAST(f[1] AS BIGINT) AS id, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS time,
       CASE WHEN regexp_full_match(f[3], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(f[3] AS FLOAT) END AS latitude, CASE WHEN regexp_full_match(f[4], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(f[4] AS FLOAT) END AS longitude, nullif(f[5], '') AS text
FROM ({ARCHIVE_FIELDS_SQL})
"""

SCORED_ARCHIVE_SQL = f"""
SELECT p.*, s.prediction, s.probability FROM ({DETECTOR_POSTS_SQL}) p JOIN (
  {naive_bayes_scores_sql(TRAIN_CLASSIFIER_SQL, f"SELECT row_id, text FROM ({DETECTOR_POSTS_SQL})")}
) s USING (row_id)
"""

SCORE_ARCHIVE_SQL = f"SELECT id, time, prediction, probability FROM ({SCORED_ARCHIVE_SQL})"

DETECT_EVENTS_SQL = f"""
SELECT id, time, latitude, longitude, text, prediction FROM ({SCORED_ARCHIVE_SQL}) WHERE prediction <> 0
"""

BACKFILL_EVENTS_BY_DAY_SQL = f"""
SELECT id, time, latitude, longitude, text, prediction, CAST(time AS DATE) AS day
FROM ({SCORED_ARCHIVE_SQL}) WHERE prediction <> 0
"""

STREAM_CATEGORY_COUNTS_HOURLY_SQL = f"""
SELECT prediction, date_trunc('hour', time) AS window_start, count(*) AS events
FROM ({SCORED_ARCHIVE_SQL}) WHERE prediction <> 0 AND time IS NOT NULL GROUP BY ALL
"""

TOP_TERMS_PER_CATEGORY_SQL = f"""
WITH docs AS (SELECT row_id, prediction AS label, text FROM ({SCORED_ARCHIVE_SQL}) WHERE prediction <> 0),
doc_terms AS ({DOC_TERMS_SQL})
SELECT prediction, CAST(rank AS INTEGER) AS rank, term, occurrences FROM (
  SELECT label AS prediction, term, count(*) AS occurrences,
         row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, term) AS rank
  FROM doc_terms GROUP BY label, term)
WHERE rank <= 20
"""

PREDICTION_MIX_DAILY_SQL = f"""
WITH s AS (SELECT CAST(time AS DATE) AS day, prediction FROM ({SCORED_ARCHIVE_SQL})),
priors AS (SELECT CAST(label AS DOUBLE) AS label, count(*) / sum(count(*)) OVER () AS prior_share
           FROM training_posts WHERE label IS NOT NULL GROUP BY label)
SELECT day, prediction, count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
       any_value(p.prior_share) AS prior_share
FROM s LEFT JOIN priors p ON p.label = s.prediction GROUP BY day, prediction
"""

DETECT_EVENTS_FROM_FEED_SQL = f"""
WITH posts AS (SELECT row_number() OVER (ORDER BY id, time, text, latitude, longitude) AS row_id, *
               FROM ({COLLECT_POSTS_SQL}))
SELECT p.id, p.time, p.latitude, p.longitude, p.text, s.prediction FROM posts p JOIN (
  {naive_bayes_scores_sql(TRAIN_CLASSIFIER_SQL, "SELECT row_id, text FROM posts")}
) s USING (row_id) WHERE s.prediction <> 0
"""

# Events of the last hour before $as_of.
LIVE_EVENT_MAP_SQL = f"""
SELECT * FROM ({DETECT_EVENTS_FROM_FEED_SQL}) WHERE epoch($as_of) - epoch(time) <= 3600
"""

MAINTAIN_EVENT_TABLE_SQL = f"""
WITH posts AS (SELECT id AS row_id, * FROM ({CURRENT_POSTS_SQL})
               WHERE lang = 'en' AND ((lon BETWEEN -74.44 AND -73.44 AND lat BETWEEN 40.23 AND 41.23)
                                   OR (lon BETWEEN -10.85 AND 2.02 AND lat BETWEEN 49.82 AND 59.48)))
SELECT p.id, p.last_seq, p.time, CAST(p.lat AS FLOAT) AS latitude, CAST(p.lon AS FLOAT) AS longitude, p.text, s.prediction
FROM posts p JOIN (
  {naive_bayes_scores_sql(TRAIN_CLASSIFIER_SQL, "SELECT row_id, text FROM posts")}
) s USING (row_id) WHERE s.prediction <> 0
"""
