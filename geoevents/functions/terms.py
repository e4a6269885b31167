"""Terms of a post for the classifier: lower-case whitespace tokens minus stop words."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark ML's default English stop words (StopWordsRemover), 181 entries.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about against between "
    "into through during before after above below to from up down in out on off over under again "
    "further then once here there when where why how all any both each few more most other some "
    "such no nor not only own same so than too very s t can will just don should now i'll you'll "
    "he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're "
    "they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't "
    "doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's "
    "how's let's ought that's there's what's when's where's who's why's would"
).split()

NUM_FEATURES = 5000


def with_terms(df: DataFrame, text_col: str = "text", out_col: str = "terms") -> DataFrame:
    """Add the classifier's terms of a text column, exactly as the model makes them.

    Null text counts as ''.  Lower-case, split at each whitespace character
    (leading and inner empty tokens kept, trailing ones dropped), then remove
    stop words ignoring case.
    """
    tmp_text, tmp_tokens = f"_{out_col}_text", f"_{out_col}_tokens"
    staged = df.withColumn(tmp_text, F.coalesce(F.col(text_col), F.lit("")))
    tokens = Tokenizer(inputCol=tmp_text, outputCol=tmp_tokens).transform(staged)
    out = StopWordsRemover(inputCol=tmp_tokens, outputCol=out_col, stopWords=list(ENGLISH_STOP_WORDS),
                           caseSensitive=False).transform(tokens)
    return out.drop(tmp_text, tmp_tokens)
