"""Text jobs: hashtags, lemmas, entities, tokens, tags and post annotation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoevents import schemas
from geoevents.functions import text as T
from geoevents.operators import annotate as A
from geoevents.operators import ingest
from geoevents.operators.heavy_hitters import daily_heavy_hitters
from geoevents.plans.ingest import DEDUPE_RAW_POSTS_SQL, FEED_POSTS_SQL, dedupe_raw_posts
from geoevents.session import run_folder
from geoevents.sources import post_csv, tables
from geoevents.streaming import jobs
from geoevents.streaming.appended import appended_rows
from geoevents.streaming.runner import await_done

ARCHIVE_KEY = ["file_name", "line_no"]


def feed_posts(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line accepted as a post, before language and region filters."""
    return ingest.accepted_posts(tables.raw_lines(spark, base))


def archive(spark: SparkSession, base: str) -> DataFrame:
    """The captured posts archive with its line key (file_name, line_no)."""
    return post_csv.archive_from_lines(tables.read_lines_table(spark, base, "post_lines"), keep=ARCHIVE_KEY)


def side_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return tables.read_table(spark, base, name)


# ---------------------------------------------------------------- hashtags

def hashtag_rows(posts: DataFrame, keys: list[str]) -> DataFrame:
    return (posts.select(*keys, F.posexplode(T.hashtags(F.col("text"))).alias("_p", "hashtag"))
            .select(*keys, (F.col("_p") + 1).cast("int").alias("position"), "hashtag"))


def extract_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags of every post in the feed, in order of appearance."""
    return hashtag_rows(feed_posts(spark, base), ["seq", "id"]).select("seq", "position", "id", "hashtag")


def _tags(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased hashtag occurrences with their post id and time."""
    return (hashtag_rows(feed_posts(spark, base), ["seq", "id", "time"])
            .withColumn("tag", F.lower("hashtag")))


def hashtag_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    """Posts per hashtag per day, case-insensitively."""
    rows = _tags(spark, base).where(F.col("id").isNotNull() & F.col("time").isNotNull())
    return rows.groupBy(F.to_date("time").alias("day"), "tag").agg(F.countDistinct("id").alias("posts"))


def approx_trending_hashtags(spark: SparkSession, base: str, support: float = 0.01,
                             error: float = 0.0025) -> DataFrame:
    """Each day's heavy-hitter hashtags from summaries of bounded size."""
    rows = _tags(spark, base).where(F.col("time").isNotNull()).select(F.to_date("time").alias("day"), "tag")
    return daily_heavy_hitters(rows, "day", "tag", support, error).withColumnRenamed("count", "occurrences")


def hashtag_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """How many posts use each pair of different hashtags together."""
    rows = _tags(spark, base).where(F.col("id").isNotNull())
    per_post = rows.groupBy("id").agg(F.collect_set("tag").alias("tags"))
    # Pairs are formed inside each post's own tag set and streamed out by two
    # generators, so no row ever holds all of a long post's pairs at once.
    firsts = per_post.select("tags", F.explode("tags").alias("tag_a"))
    pairs = firsts.select("tag_a", F.explode(F.filter("tags", lambda b: b > F.col("tag_a"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def trending_hashtags_window(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The top hashtags of sliding one-hour windows, counted as the feed streams in."""
    folder = run_folder(spark, "trending_hashtags")
    out = f"{folder}/counts"
    await_done(jobs.window_tag_counts(tables.raw_line_stream(spark, base), out, f"{folder}/checkpoint"))
    counts = jobs.highest_counts(appended_rows(spark, out), ["window_start", "tag"], "posts")
    w = Window.partitionBy("window_start").orderBy(F.col("posts").desc(), F.col("tag").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "tag", "posts"))


# ------------------------------------------------------- lemmas and entities

def _feed_tokens(spark: SparkSession, base: str) -> DataFrame:
    return A.explode_tokens(feed_posts(spark, base), ["seq"], T.whitespace_tokens(F.col("text")))


def lemmatize_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Each word of every post with its dictionary base form."""
    return A.lemmatize(_feed_tokens(spark, base), side_table(spark, base, "lemmas")).select(
        "seq", "position", "token", "lemma")


def extract_entities(spark: SparkSession, base: str) -> DataFrame:
    """Named places, people, organisations and other names from the gazetteer."""
    posts = feed_posts(spark, base)
    return A.entity_tokens(posts, ["seq"], F.col("text"), side_table(spark, base, "gazetteer")).select(
        "seq", "position", "token", "tag")


def entity_mentions_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily posts mentioning each gazetteer entity."""
    posts = feed_posts(spark, base).where(F.col("id").isNotNull() & F.col("time").isNotNull())
    tagged = A.entity_tokens(posts, ["seq", "id", "time"], F.col("text"), side_table(spark, base, "gazetteer"))
    found = A.mentions(tagged, ["seq", "id", "time"])
    return (found.groupBy(F.to_date("time").alias("day"), "mention", "tag")
            .agg(F.countDistinct("id").alias("posts")))


def median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of ``value`` for each key: the mean of the two middle ones of an even number.

    Equal values are counted first, so a key's busiest places take one row each.
    """
    counts = rows.groupBy(key, value).agg(F.count("*").alias("n"))
    seen = F.sum("n").over(Window.partitionBy(key).orderBy(value))
    total = F.sum("n").over(Window.partitionBy(key))
    ranked = counts.select(key, value, seen.alias("_last"), (seen - F.col("n")).alias("_before"), total.alias("_all"))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_before") < place) & (place <= F.col("_last")), F.col(value)))
    return ranked.groupBy(key).agg(((at(F.floor((F.col("_all") + 1) / 2)) + at(F.floor(F.col("_all") / 2) + 1)) / 2).alias(value))


def locate_posts_by_mention(spark: SparkSession, base: str) -> DataFrame:
    """Estimate where unlocated posts belong from the places they name, as learned from located posts.

    A named place lies at the median latitude and longitude of the located posts
    that name it; of a post's places, the one that most located posts name counts.
    """
    posts = dedupe_raw_posts(spark, base).select("id", "text", "latitude", "longitude")
    tagged = A.entity_tokens(posts, ["id", "latitude", "longitude"], F.col("text"), side_table(spark, base, "gazetteer"))
    places = A.mentions(tagged, ["id", "latitude", "longitude"]).where("tag = 'LOCATION'").select(
        "id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"), "mention").distinct()
    folder = run_folder(spark, "mentions")
    places.write.parquet(folder)
    places = spark.read.parquet(folder)
    unlocated = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    located = places.where(~unlocated)
    known = (located.groupBy("mention").agg(F.count("*").alias("evidence"))
             .join(median(located, "mention", "latitude"), "mention").join(median(located, "mention", "longitude"), "mention"))
    best = places.where(unlocated).select("id", "mention").join(A.small(known), "mention").groupBy("id").agg(
        F.min(F.struct((-F.col("evidence")).alias("rank"), "mention", "latitude", "longitude", "evidence")).alias("best"))
    return best.select("id", "best.mention", "best.latitude", "best.longitude", "best.evidence")


# ------------------------------------------------------ archive annotation

def clean_social_text(spark: SparkSession, base: str) -> DataFrame:
    """Archive text with @handles removed and lengthened runs cut to three."""
    return archive(spark, base).select("tweet_id", "tweet", T.clean_social_text(F.col("tweet")).alias("cleaned"))


def _social_tokens(spark: SparkSession, base: str) -> DataFrame:
    posts = archive(spark, base)
    return A.explode_tokens(posts, ARCHIVE_KEY + ["tweet_id"],
                            T.social_tokens(T.clean_social_text(F.col("tweet"))))


def social_tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Social-media tokens of each archived post, one row per token."""
    return _social_tokens(spark, base)


def pos_tag(spark: SparkSession, base: str) -> DataFrame:
    """One part-of-speech tag per token of each archived post; context decides where the lexicon lists several."""
    keys = ARCHIVE_KEY + ["tweet_id"]
    folder = run_folder(spark, "possible_tags")
    A.possible_tags(_social_tokens(spark, base), keys, side_table(spark, base, "lexicon")).write.parquet(folder)
    posts = spark.read.parquet(folder)
    return A.likeliest_tags(posts, A.tag_transitions(posts)).select(*keys, F.inline("tokens"))


def extract_terms(spark: SparkSession, base: str) -> DataFrame:
    """Noun, verb and adjective tokens as (base form, tag)."""
    tagged = pos_tag(spark, base).where(A.is_term_tag(F.col("tag")))
    return (A.lemmatize(tagged, side_table(spark, base, "lemmas"))
            .select(*ARCHIVE_KEY, "tweet_id", "position", "token", "lemma", "tag"))


def annotations(posts: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame, lemmas: DataFrame,
                gazetteer: DataFrame, dictionaries: "A.Dictionaries | None" = None) -> DataFrame:
    """Add ``hashtags``, ``terms`` and ``entities`` (arrays of token/tag pairs) to each post.

    Tokens are the social-media tokens of the cleaned text.  When the three
    dictionaries pass their size check, each post is annotated by one narrow
    projection over its own tokens, with no shuffle.  Otherwise tokens are
    exploded, joined with the dictionaries and regrouped per post key in
    token order.  Posts without any annotation keep empty lists.
    """
    tokens_col = T.social_tokens(T.clean_social_text(F.col(text_col)))
    d = dictionaries or A.Dictionaries(lexicon, lemmas, gazetteer)
    if d.usable:
        annotated = A.annotate_tokens(F.col("_tokens"), d)
        # Behind a one-element explode, so filters on the annotations stay above
        # it and each post is annotated once.
        staged = posts.withColumn("_tokens", tokens_col).select("*", F.explode(F.array(annotated)).alias("_a"))
        cols = A.annotation_columns(F.col("_a"))
        return staged.select(*posts.columns, *[c.alias(n) for n, c in cols.items()])
    return joined_annotations(posts, keys, tokens_col, lexicon, lemmas, gazetteer)


def joined_annotations(posts: DataFrame, keys: list[str], tokens_col, lexicon: DataFrame, lemmas: DataFrame,
                       gazetteer: DataFrame) -> DataFrame:
    """The join-based annotation path for dictionaries too large to inline."""
    with_tokens = posts.withColumn("_tokens", tokens_col)
    tokens = A.explode_tokens(with_tokens, keys, F.col("_tokens"))
    terms = (A.lemmatize(A.pos_tag(tokens, lexicon).where(A.is_term_tag(F.col("tag"))), lemmas)
             .select(*keys, "position", F.lit("term").alias("kind"), F.col("lemma").alias("token"), "tag"))
    ents = (A.tag_entities(with_tokens, keys, F.col("_tokens"), gazetteer)
            .select(*keys, "position", F.lit("entity").alias("kind"), "token", "tag"))
    grouped = (terms.unionByName(ents).groupBy(*keys)
               .agg(F.array_sort(F.collect_list(F.struct("position", "kind", "token", "tag"))).alias("_a")))

    def pick(kind: str):
        return F.coalesce(F.transform(F.filter("_a", lambda s: s["kind"] == kind),
                                      lambda s: F.struct(s["token"].alias("token"), s["tag"].alias("tag"))),
                          F.array().cast(schemas.TOKEN_TAG))

    hashtags = F.coalesce(F.transform(F.filter("_tokens", lambda t: t.rlike(r"^#[\p{L}\p{Nd}_]+$")),
                                      lambda t: F.struct(t.alias("token"), F.lit("HT").alias("tag"))),
                          F.array().cast(schemas.TOKEN_TAG))
    return (with_tokens.join(grouped, keys, "left")
            .withColumn("hashtags", hashtags)
            .withColumn("terms", pick("term"))
            .withColumn("entities", pick("entity"))
            .drop("_a", "_tokens"))


def drop_unannotated(df: DataFrame) -> DataFrame:
    """Drop posts that have neither hashtags nor entities."""
    return df.where((F.size("hashtags") > 0) | (F.size("entities") > 0))


def annotate_posts(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags, lemmatised terms and entities of every archived post that has hashtags or entities."""
    annotated = annotations(archive(spark, base), ARCHIVE_KEY, "tweet",
                            side_table(spark, base, "lexicon"), side_table(spark, base, "lemmas"),
                            side_table(spark, base, "gazetteer"))
    return drop_unannotated(annotated).select(
        *ARCHIVE_KEY, "tweet_id", "timestamp", "lat", "lon", "tweet", "hashtags", "terms", "entities")


def cluster_post_terms(spark: SparkSession, base: str, k: int = 8, seed: int = 1,
                       num_features: int = 4096) -> DataFrame:
    """Group annotated posts into clusters of similar posts by their extracted terms.

    Terms (lemma and tag) become TF-IDF vectors normalised to unit length, so
    k-means on them groups posts by cosine similarity.  Returns each post's key,
    id and cluster.
    """
    annotated = annotate_posts(spark, base)
    docs = annotated.select(*ARCHIVE_KEY, "tweet_id",
                            F.transform("terms", lambda t: F.lower(t["token"])).alias("_terms"))
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features).transform(docs)
    # k-means passes over its input once per iteration: the term vectors are
    # written once to the shared folder and the iterations read that table.
    table = f"{run_folder(spark, 'cluster_terms')}/tf"
    tf.write.parquet(table)
    tf = spark.read.parquet(table)
    idf = IDF(inputCol="_tf", outputCol="_tfidf").fit(tf).transform(tf)
    unit = Normalizer(inputCol="_tfidf", outputCol="_features").transform(idf)
    model = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=10).fit(unit)
    return (model.transform(unit)
            .select(*ARCHIVE_KEY, "tweet_id", F.col("cluster").cast("int").alias("cluster"), "_terms")
            .withColumnRenamed("_terms", "terms"))


def stream_annotations(spark: SparkSession, base: str) -> DataFrame:
    """Annotate posts as they arrive on the feed; returns the annotated stream's output."""
    folder = run_folder(spark, "stream_annotations")
    out = f"{folder}/annotated"
    query = jobs.annotate_stream(tables.raw_line_stream(spark, base), side_table(spark, base, "lexicon"),
                                 side_table(spark, base, "lemmas"), side_table(spark, base, "gazetteer"),
                                 annotations, out, f"{folder}/checkpoint")
    await_done(query)
    return spark.read.parquet(out).drop("batch").select(
        "seq", "id", "time", "latitude", "longitude", "text", "hashtags", "terms", "entities")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

# Hashtags: a '#' at the start or after a character that is not a letter,
# digit, '_' or '&' (matched as a consumed prefix, since RE2 has no look-behind).
HASHTAG_ROWS_SQL = rf"""
SELECT seq, id, time, CAST(pos AS INTEGER) AS position, tags[pos] AS hashtag FROM (
  SELECT seq, id, time, tags, generate_subscripts(tags, 1) AS pos FROM (
    SELECT seq, id, time,
           regexp_extract_all(text, '(^|[^\p{{L}}\p{{Nd}}_&])(#[\p{{L}}\p{{Nd}}_]+)', 2) AS tags
    FROM ({FEED_POSTS_SQL})))
"""

EXTRACT_HASHTAGS_SQL = f"SELECT seq, position, id, hashtag FROM ({HASHTAG_ROWS_SQL})"

HASHTAG_COUNTS_DAILY_SQL = f"""
SELECT CAST(time AS DATE) AS day, lower(hashtag) AS tag, count(DISTINCT id) AS posts
FROM ({HASHTAG_ROWS_SQL}) WHERE id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH t AS (SELECT DISTINCT id, lower(hashtag) AS tag FROM ({HASHTAG_ROWS_SQL}) WHERE id IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY ALL
"""

TRENDING_HASHTAGS_WINDOW_SQL = f"""
WITH t AS (SELECT DISTINCT id, lower(hashtag) AS tag,
                  to_timestamp(floor(epoch(time) / 600) * 600 - k * 600) AS window_start
           FROM ({HASHTAG_ROWS_SQL}), range(0, 6) r(k)
           WHERE id IS NOT NULL AND time IS NOT NULL)
SELECT CAST(window_start AS TIMESTAMP) AS window_start, CAST(rank AS INTEGER) AS rank, tag, posts FROM (
  SELECT window_start, tag, posts, row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, tag) AS rank
  FROM (SELECT window_start, tag, count(*) AS posts FROM t GROUP BY ALL))
WHERE rank <= 10
"""

# Whitespace as Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
TOKEN_ROWS_SQL = rf"""
SELECT seq, id, time, CAST(pos AS INTEGER) AS position, tokens[pos] AS token, tokens FROM (
  SELECT seq, id, time, tokens, generate_subscripts(tokens, 1) AS pos FROM (
    SELECT seq, id, time,
           list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS tokens
    FROM ({FEED_POSTS_SQL})))
"""

LEMMATIZE_TOKENS_SQL = f"""
SELECT t.seq, t.position, t.token, coalesce(l.lemma, t.token) AS lemma
FROM ({TOKEN_ROWS_SQL}) t LEFT JOIN (SELECT form, min(lemma) AS lemma FROM lemmas GROUP BY form) l
  ON t.token = l.form
"""

ENTITY_ROWS_SQL = rf"""
WITH phr AS (
  SELECT DISTINCT array_to_string(words, ' ') AS key, len(words) AS n, tag FROM (
    SELECT list_filter(regexp_split_to_array(phrase, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS words, tag
    FROM gazetteer) WHERE len(words) > 0),
grams AS (
  SELECT t.seq, t.id, t.time, t.position AS start, p.n, p.tag, p.key
  FROM ({TOKEN_ROWS_SQL}) t JOIN phr p
    ON t.position + p.n - 1 <= len(t.tokens)
   AND array_to_string(t.tokens[t.position : t.position + p.n - 1], ' ') = p.key),
covered AS (
  SELECT seq, id, time, start + k AS position, n, start, tag, string_split(key, ' ')[k + 1] AS token
  FROM grams, range(0, 8) r(k) WHERE k < n)
SELECT seq, id, time, CAST(position AS INTEGER) AS position,
       arg_min(token, (-n, start, tag)) AS token, arg_min(tag, (-n, start, tag)) AS tag
FROM covered GROUP BY seq, id, time, position
"""

EXTRACT_ENTITIES_SQL = f"SELECT seq, position, token, tag FROM ({ENTITY_ROWS_SQL})"

# Runs of neighbouring tokens with one tag, joined.
MENTION_ROWS_SQL = f"""
SELECT seq, id, time, tag, string_agg(token, ' ' ORDER BY position) AS mention FROM (
  SELECT *, position - row_number() OVER (PARTITION BY seq, tag ORDER BY position) AS run
  FROM ({ENTITY_ROWS_SQL}) WHERE id IS NOT NULL)
GROUP BY seq, id, time, tag, run
"""

ENTITY_MENTIONS_BY_DAY_SQL = f"""
SELECT CAST(time AS DATE) AS day, mention, tag, count(DISTINCT id) AS posts
FROM ({MENTION_ROWS_SQL}) WHERE time IS NOT NULL GROUP BY ALL
"""

LOCATE_POSTS_BY_MENTION_SQL = f"""
WITH places AS (
  SELECT DISTINCT p.id, CAST(p.latitude AS DOUBLE) AS lat, CAST(p.longitude AS DOUBLE) AS lon, m.mention
  FROM ({MENTION_ROWS_SQL}) m JOIN ({DEDUPE_RAW_POSTS_SQL}) p USING (seq) WHERE m.tag = 'LOCATION'),
known AS (SELECT mention, median(lat) AS lat, median(lon) AS lon, count(*) AS n
          FROM places WHERE NOT (lat = 0 AND lon = 0) GROUP BY mention)
SELECT id, arg_min(mention, (-n, mention)) AS mention, arg_min(k.lat, (-n, mention)) AS latitude,
       arg_min(k.lon, (-n, mention)) AS longitude, max(n) AS evidence
FROM places p JOIN known k USING (mention) WHERE p.lat = 0 AND p.lon = 0 GROUP BY id
"""
