"""Annotating posts from dictionaries: part-of-speech tags, lemmas and named entities.

Tags, base forms and entity names come from caller-supplied tables (a lexicon,
a lemma list and a gazetteer) instead of per-post calls into a tagger, so the
work is a handful of joins that Spark distributes.  Dictionaries are broadcast
after their size is checked; beyond the bound the same joins shuffle.

Token order is kept through explode and regroup by carrying each token's
position, and rows are identified by a caller-given key, since post ids may
repeat.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.text import whitespace_tokens

BROADCAST_MAX_ROWS = 1_000_000


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dictionary for broadcast when its size is checked to be within bounds."""
    return F.broadcast(df) if df.count() <= max_rows else df


def explode_tokens(df: DataFrame, keys: list[str], tokens: Column) -> DataFrame:
    """One row per token: keys, ``position`` (from 1) and ``token``."""
    return (df.select(*keys, F.posexplode(tokens).alias("_p", "token"))
              .select(*keys, (F.col("_p") + 1).cast("int").alias("position"), "token"))


# ------------------------------------------------------------------ lemmas

def lemma_dictionary(lemmas: DataFrame) -> DataFrame:
    """One lemma per form: the smallest in code-point order when a form has several."""
    return lemmas.groupBy("form").agg(F.min("lemma").alias("lemma"))


def lemmatize(tokens: DataFrame, lemmas: DataFrame, token_col: str = "token", out_col: str = "lemma") -> DataFrame:
    """Add the base form of each token (exact match), or the token itself."""
    d = small(lemma_dictionary(lemmas).select(F.col("form").alias("_form"), F.col("lemma").alias("_lemma")))
    joined = tokens.join(d, tokens[token_col] == d["_form"], "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_lemma"), F.col(token_col)))
            .drop("_form", "_lemma"))


# ---------------------------------------------------------------- entities

def phrase_dictionary(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer phrases as single-spaced word sequences with their length."""
    words = whitespace_tokens(F.col("phrase"))
    return (gazetteer.select(F.array_join(words, " ").alias("key"), F.size(words).alias("n"), "tag")
            .where(F.col("n") > 0).dropDuplicates(["key", "n", "tag"]))


def tag_entities(df: DataFrame, keys: list[str], tokens: Column, gazetteer: DataFrame) -> DataFrame:
    """Tag tokens covered by gazetteer phrases: one row per tagged token.

    A phrase matches where consecutive tokens equal its words exactly.  Each
    token takes the tag of the longest match covering it, then the leftmost,
    then the smallest tag.  Returns keys, ``position``, ``token``, ``tag``.

    Phrases are looked up by their first word, so only tokens that can begin a
    phrase are compared any further.
    """
    words = F.split("key", " ")
    phrases = small(phrase_dictionary(gazetteer).select(words.alias("_words"), words[0].alias("_first"), "n", "tag"))
    longest = phrases.agg(F.max("n")).first()[0] or 1
    base = df.select(*keys, tokens.alias("_tokens"))
    starts = F.when(F.size("_tokens") > 0, F.sequence(F.lit(1), F.size("_tokens"))).otherwise(F.array().cast("array<int>"))
    begun = base.select(*keys, F.inline(F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.get("_tokens", i - 1).alias("_first"), F.slice("_tokens", i, longest).alias("_ahead")))))
    matches = begun.join(phrases, "_first").where(F.slice("_ahead", 1, F.col("n")) == F.col("_words"))
    covered = matches.select(*keys, "start", "n", "tag", "_words",
                             F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("_k"))
    ranked = covered.select(*keys, (F.col("start") + F.col("_k")).cast("int").alias("position"),
                            F.struct((-F.col("n")).alias("neg_len"), F.col("start"), F.col("tag"),
                                     F.get(F.col("_words"), F.col("_k")).alias("token")).alias("_m"))
    best = ranked.groupBy(*keys, "position").agg(F.min("_m").alias("_m"))
    return best.select(*keys, "position", "_m.token", "_m.tag")


def entity_tokens(df: DataFrame, keys: list[str], text: Column, gazetteer: DataFrame) -> DataFrame:
    """Entities over whitespace tokens of a text."""
    return tag_entities(df, keys, whitespace_tokens(text), gazetteer)


def mentions(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Merge maximal runs of consecutive positions with the same tag into mentions.

    Returns keys, ``mention`` (words joined by single spaces), ``tag``.
    """
    from pyspark.sql.window import Window
    w = Window.partitionBy(*keys, "tag").orderBy("position")
    runs = tagged.withColumn("_run", F.col("position") - F.row_number().over(w))
    grouped = runs.groupBy(*keys, "tag", "_run").agg(
        F.array_sort(F.collect_list(F.struct("position", "token"))).alias("_w"))
    return grouped.select(*keys, F.array_join(F.transform("_w", lambda s: s["token"]), " ").alias("mention"),
                          "tag")


# ------------------------------------------------------------- POS tagging

def lexicon_dictionary(lexicon: DataFrame) -> DataFrame:
    """One tag per lower-cased, trimmed token; the smallest tag where several are listed."""
    return (lexicon.select(F.lower(F.trim("token")).alias("_lex_token"), "tag")
            .groupBy("_lex_token").agg(F.min("tag").alias("_lex_tag")))


def shape_tag(token: Column) -> Column:
    """Tag for tokens the lexicon does not list, from their shape and suffix."""
    return (F.when(token.rlike(r"^#[\p{L}\p{Nd}_]+$"), F.lit("HT"))
             .when(token.rlike(r"^(https?://|www\.)"), F.lit("URL"))
             .when(token.rlike(r"^@[A-Za-z0-9_]+$"), F.lit("USR"))
             .when(token.rlike(r"^[\p{Nd}][\p{Nd}.,:/]*$"), F.lit("CD"))
             .when(token.rlike(r"^[^\p{L}\p{Nd}]+$") & (F.length(token) >= 2), F.lit("UH"))
             .when(token.rlike(r"^[^\p{L}\p{Nd}]$"), F.lit("."))
             .when(token.rlike(r"^\p{Lu}"), F.lit("NNP"))
             .when(token.rlike(r"(?i)ing$"), F.lit("VBG"))
             .when(token.rlike(r"(?i)ed$"), F.lit("VBD"))
             .when(token.rlike(r"(?i)ly$"), F.lit("RB"))
             .when(token.rlike(r"(?i)[^s]s$"), F.lit("NNS"))
             .otherwise(F.lit("NN")))


def pos_tag(tokens: DataFrame, lexicon: DataFrame, token_col: str = "token") -> DataFrame:
    """Add ``tag``: HT for hashtags, the lexicon's tag, else a tag from the token's shape."""
    d = small(lexicon_dictionary(lexicon))
    joined = tokens.join(d, F.lower(tokens[token_col]) == d["_lex_token"], "left")
    tok = F.col(token_col)
    tag = (F.when(tok.rlike(r"^#[\p{L}\p{Nd}_]+$"), F.lit("HT"))
            .when(F.col("_lex_tag").isNotNull(), F.col("_lex_tag"))
            .otherwise(shape_tag(tok)))
    return joined.withColumn("tag", tag).drop("_lex_token", "_lex_tag")


def possible_tags(tokens: DataFrame, keys: list[str], lexicon: DataFrame) -> DataFrame:
    """Each text's tokens in order as ``tokens``: position, token and the ``tags`` that it may have.

    These are HT for hashtags, all tags that the lexicon lists, or one from the
    token's shape.
    """
    listed = small(lexicon.groupBy(F.lower(F.trim("token")).alias("_word")).agg(F.sort_array(F.collect_set("tag")).alias("_listed")))
    token = F.col("token")
    tags = (F.when(token.rlike(r"^#[\p{L}\p{Nd}_]+$"), F.array(F.lit("HT")))
             .otherwise(F.coalesce("_listed", F.array(shape_tag(token)))))
    joined = tokens.join(listed, F.lower("token") == F.col("_word"), "left")
    return joined.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("position", "token", tags.alias("tags")))).alias("tokens"))


def tag_transitions(texts: DataFrame) -> dict[str, float]:
    """The log chance of each tag after another, as ``"from to"``, from neighbours that can have one tag only."""
    pairs = texts.select(F.inline(F.zip_with(F.col("tokens"), F.slice("tokens", F.lit(2), F.greatest(F.size("tokens"), F.lit(1))), lambda a, b: F.struct(
        a["tags"].alias("first"), b["tags"].alias("second"))))).where((F.size("first") == 1) & (F.size("second") == 1))
    # At most one row for each two tags.
    counts = pairs.groupBy(F.col("first")[0].alias("first"), F.col("second")[0].alias("second")).count().collect()
    total = Counter()
    for row in counts:
        total[row["first"]] += row["count"]
    return {f"{row['first']} {row['second']}": math.log(row["count"] / (total[row["first"]] + 1)) for row in counts}


def likeliest_tags(texts: DataFrame, transitions: dict[str, float]) -> DataFrame:
    """Replace each token's possible tags by the one of the likeliest sequence over its text.

    A hidden Markov model in which a token says no more than which tags it may
    have; sequences are extended token by token, keeping the best for each tag.
    """
    chances = F.map_from_arrays(F.lit(list(transitions)).cast("array<string>"), F.lit(list(transitions.values())).cast("array<double>"))
    unseen = F.lit(min(transitions.values(), default=0.0) - 1)

    def extend(best: Column, token: Column) -> Column:
        def step(path: Column, tag: Column) -> Column:
            chance = F.coalesce(F.try_element_at(chances, F.concat_ws(" ", F.element_at(path["tags"], -1), tag)), unseen)
            # Where there is no choice, chances are the same for all and need no look-up.
            free = (F.size(token["tags"]) == 1) & (F.size(best) == 1) | (F.size(path["tags"]) == 0)
            return F.struct((path["chance"] + F.when(free, 0.0).otherwise(chance)).alias("chance"), F.concat(path["tags"], F.array(tag)).alias("tags"))
        return F.transform(token["tags"], lambda tag: F.array_max(F.transform(best, lambda path: step(path, tag))))

    start = F.array(F.struct(F.lit(0.0).alias("chance"), F.array().cast("array<string>").alias("tags")))
    found = F.array_max(F.aggregate("tokens", start, extend))["tags"]
    return texts.withColumn("tokens", F.zip_with("tokens", found, lambda token, tag: F.struct(
        token["position"].alias("position"), token["token"].alias("token"), tag.alias("tag"))))


def is_term_tag(tag: Column) -> Column:
    """Nouns, verbs and adjectives."""
    return tag.startswith("NN") | tag.startswith("VB") | tag.startswith("JJ")


# ------------------------------------------------- per-row annotation path

# Spark finds a key in a literal map by scanning its entries, so only small
# dictionaries are inlined; larger ones go through hash joins instead.
MAP_MAX_ENTRIES = 1_000


def bounded_rows(pairs: DataFrame, max_entries: int = MAP_MAX_ENTRIES) -> list | None:
    """The rows of a dictionary, or None when it has more than ``max_entries``.

    At most ``max_entries + 1`` rows ever reach the driver.
    """
    rows = pairs.limit(max_entries + 1).collect()
    return None if len(rows) > max_entries else rows


def map_literal(rows: list) -> Column:
    """(key, value) rows as a map literal carried inside the plan as two arrays."""
    return F.map_from_arrays(F.lit([r[0] for r in rows]).cast("array<string>"),
                             F.lit([r[1] for r in rows]).cast("array<string>"))


class Dictionaries:
    """Lexicon, lemma and gazetteer lookups prepared for per-row annotation.

    Each dictionary is read only after its size is checked, like a broadcast;
    ``usable`` is False when any of them is too large to inline.
    """

    def __init__(self, lexicon: DataFrame, lemmas: DataFrame, gazetteer: DataFrame,
                 max_entries: int = MAP_MAX_ENTRIES):
        phrases = (phrase_dictionary(gazetteer).groupBy("key")
                   .agg(F.min("tag").alias("tag"), F.max("n").alias("n")))
        lex = bounded_rows(lexicon_dictionary(lexicon), max_entries)
        lem = bounded_rows(lemma_dictionary(lemmas), max_entries)
        phr = bounded_rows(phrases.select("key", "tag", "n"), max_entries)
        self.usable = lex is not None and lem is not None and phr is not None
        self.lexicon = map_literal(lex) if lex is not None else None
        self.lemmas = map_literal(lem) if lem is not None else None
        self.phrases = map_literal(phr) if phr is not None else None
        self.lengths = sorted({r[2] for r in phr}) if phr is not None else []


def _lookup(m: Column, key: Column) -> Column:
    return F.try_element_at(m, key)


def annotate_tokens(tokens: Column, d: Dictionaries) -> Column:
    """array<struct<position, token, tag, lemma, entity>> for a token array, in order.

    ``tag`` is HT for hashtags, else the lexicon's tag, else one from the
    token's shape; ``lemma`` is the listed base form or the token; ``entity``
    is the tag of the longest, then leftmost, gazetteer phrase covering the
    token (null when none).
    """
    size = F.size(tokens)

    def phrase_tag(start: Column, n: int) -> Column:
        fits = (start >= 1) & (start + n - 1 <= size)
        return F.when(fits, _lookup(d.phrases, F.array_join(F.slice(tokens, start, n), " ")))

    def entity_at(i: Column) -> Column:
        if not d.lengths:
            return F.lit(None).cast("string")
        candidates = F.array(*[
            F.struct(F.lit(-n).alias("neg_len"), (i - k).alias("start"), phrase_tag(i - k, n).alias("tag"))
            for n in d.lengths for k in range(n)])
        return F.array_min(F.filter(candidates, lambda c: c["tag"].isNotNull()))["tag"]

    def one(i: Column) -> Column:
        tok = F.get(tokens, i - 1)
        tag = (F.when(tok.rlike(r"^#[\p{L}\p{Nd}_]+$"), F.lit("HT"))
                .otherwise(F.coalesce(_lookup(d.lexicon, F.lower(tok)), shape_tag(tok))))
        return F.struct(i.cast("int").alias("position"), tok.alias("token"), tag.alias("tag"),
                        F.coalesce(_lookup(d.lemmas, tok), tok).alias("lemma"), entity_at(i).alias("entity"))

    positions = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    return F.transform(positions, one)


def pairs_of(annotated: Column, keep, token_field: str, tag_field: str) -> Column:
    """Filter annotated tokens and shape them as array<struct<token, tag>>."""
    return F.transform(F.filter(annotated, keep),
                       lambda s: F.struct(s[token_field].alias("token"), s[tag_field].alias("tag")))


def annotation_columns(annotated: Column) -> dict[str, Column]:
    return {
        "hashtags": pairs_of(annotated, lambda s: s["tag"] == "HT", "token", "tag"),
        "terms": pairs_of(annotated, lambda s: is_term_tag(s["tag"]), "lemma", "tag"),
        "entities": pairs_of(annotated, lambda s: s["entity"].isNotNull(), "token", "entity"),
    }
