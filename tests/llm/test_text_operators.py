"""Operators on whole texts against plain Python, with nulls, empty texts, repeats, ties and clashing columns."""

import functools
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from geoevents.llm import decontamination, encoding, extraction, language, language_model, packing, quality, token_files
from geoevents.llm.text_batches import pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, class_id string, kept string, score string"
RNG = np.random.default_rng(3)
VOCABULARY = ["".join(RNG.choice(list("abcdefgh"), RNG.integers(1, 7))) for _ in range(300)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, words))


def frame(spark, texts, langs=None):
    """Documents numbered from 0, with further columns whose names the operators use themselves."""
    rows = [(n, text, (langs or ["en"] * len(texts))[n], "s", "x", "x", "x") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def shingle_counts(text):
    words = WORD.findall(text.lower())
    return Counter(zip(*(words[k:] for k in range(5))))


def similarity(a, b):
    a, b = shingle_counts(a), shingle_counts(b)
    return (a & b).total() / max((a | b).total(), 1)


def plain_counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {n + k for n, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(x in "#*$%&|<>" for x in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_plain_python(spark):
    texts = [None, "", "a", "a a a a", "é ü\n é ü\n\n \né ü", "x\x0by\x1cz # $", "one two three one two three\none two three"]
    texts += ["".join(RNG.choice(list("ab \n\t#é|"), 60)) for _ in range(200)]
    found = {r.doc_id: tuple(r)[1:6] for r in quality.judge_quality(frame(spark, texts)).collect()}
    assert found == {n: plain_counts(text) for n, text in enumerate(texts)}


def test_language_summaries_count_every_word():
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{n}" for n in range(5000)), "w1 w4999"], "lang": ["en", "en"]})
    counts = [row for batch in quality.summarize(iter([texts])) for row in batch.to_pylist() if row["is_word"]]
    assert (len(counts), sum(row["n"] for row in counts)) == (5000, 5002)


def test_quality_keeps_prose_and_drops_symbols(spark):
    texts = [prose(200) + "." for _ in range(40)] + [" ".join(x + "***" for x in prose(200).split()), prose(10)]
    kept = {r.doc_id for r in quality.judge_quality(frame(spark, texts)).where("kept").collect()}
    assert kept == set(range(40))
    assert quality.judge_quality(frame(spark, texts).limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    scored = language.document_languages(spark, sf001).where("held_out").join(documents, "doc_id").where("text IS NOT NULL")
    assert scored.where("lang_pred = lang").count() >= 0.98 * scored.count()


def test_language_of_odd_rows(spark):
    model = language.fit([prose(50), "zzz yyy xxx www " * 10] * 10, ["a", "b"] * 10, language.Training())
    found = {r.doc_id: r for r in language.identify_languages(frame(spark, [None, "", "12 !?", "zzz yyy", prose(20)]), model).collect()}
    assert [found[n].lang_pred for n in range(5)] == ["und", "und", "und", "b", "a"]
    assert not any(found[n].accepted or found[n].score for n in range(3))
    assert language.train(frame(spark, []).limit(0)).languages == []


def test_language_model_scores(spark):
    texts = [None, "", "The cat", "the CAT sat", "unseen wörds"]
    documents = frame(spark, texts)
    found = {r.doc_id: r for r in language_model.score_texts(documents, documents.where("doc_id < 4")).collect()}
    tokens = lambda text: WORD.findall((text or "").lower()) + [None]
    counts = Counter(word for text in texts[:4] for word in tokens(text))
    total, kinds = counts.total(), len(counts)
    for n, text in enumerate(texts):
        assert (found[n].n_tokens, found[n].n_known) == (len(tokens(text)), sum(word in counts for word in tokens(text)))
        assert found[n].base_score == pytest.approx(sum(np.log10((counts[word] + 1) / (total + kinds + 1)) for word in tokens(text)))
    assert found[3].score > found[4].score and found[0].score == found[1].score < 0
    assert language_model.score_texts(documents.limit(0), documents.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_library(name):
    encoder = encoding.encoder(encoding.tokenizer_file(name))
    texts = ["a  b", " a b ", "\n a\n\n  b c", "don't  DON'T it's\tx 12 345 ²½", "ΑΣ ΣΑΣ. <|endoftext|> x", "漢字 👍🏽 ok", "İstanbul ǅ", "a \x1c b\x85 c", ""]
    texts += ["".join(RNG.choice(list(" \n\t.,'steaé1² ́ΣA漢"), 20)) for _ in range(500)]
    assert [encoder.encode(text) for text in texts] == [encoder.whole(text) for text in texts]
    assert encoder.encode(None) == b""


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_columns_of_texts_encode_as_the_library_does(name):
    encoder = encoding.encoder(encoding.tokenizer_file(name))
    texts = [None, "", "  ", "Hi, it's.'S (a)b-c_d\n\nÉa \x0b\x0c\r1a.2", "H\u0331 h\u0331 <\u0338 a<\u0338 I\u0307 \u0301x", "H", "\u0331", "", "don't\x1cSTOP\x85 now"]
    texts += ["".join(RNG.choice(list(" \n\t.,'<saHIé1² \u0301\u0331\u0338ΣA漢"), 30)) for _ in range(1000)] + [""]
    column = pa.array(["left out", *texts]).slice(1)
    found = []
    for part in pieces(column, 5000):
        ids, bounds = encoder.encode_column(part)
        found += [ids[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]
    assert found == [encoder.whole(text or "") for text in texts]
    for blank in ("", None, " "):
        ids, bounds = encoder.encode_column(next(pieces(pa.array([blank], pa.string()))))
        assert ids.tobytes() == encoder.whole(blank or "") and bounds.tolist() == [0, len(ids)]


@pytest.mark.parametrize("size", [0, 1, 4095, 4096, 4097, 30_000])
def test_coded_ids_round_trip(size):
    ids = (RNG.zipf(1.3, size) % 5000).astype("<u4")
    frequency = token_files.scaled(np.bincount(ids, minlength=5000))
    id_at = np.repeat(np.arange(5000, dtype="<u4"), frequency.astype(np.int64))
    assert np.array_equal(token_files.expand(token_files.compress(ids, frequency), size, frequency, id_at), ids)


def test_token_files_round_trip(spark):
    texts = [None, "", "hello world", prose(500), "x" * 50_000]
    path = encoding.tokenizer_file("word_bpe_49k.json")
    listing, table = token_files.write_token_files(frame(spark, texts), path, 1)
    found = sorted(tuple(row) for row in token_files.read_token_files(listing, table).collect())
    start = 0
    for (doc, at, ids), text in zip(found, texts, strict=True):
        assert (at, bytes(ids)) == (start, encoding.encoder(path).whole(text or "") + b"\1\0\0\0")
        start += len(ids) // 4
    listing, table = token_files.write_token_files(frame(spark, texts).limit(0), path, 1)
    assert token_files.read_token_files(listing, table).count() == 0


def test_packing_places_every_id_once(spark):
    texts = [None, "", prose(3000), prose(3000)] + [prose(int(n)) for n in RNG.integers(1, 700, 60)]
    path = encoding.tokenizer_file("byte_bpe_50k.json")
    plan, pieces = packing.pack_documents(frame(spark, texts), path, 0)
    documents = {n: [] for n in range(len(texts))}
    ids = {row.piece_id: bytes(row.ids) for row in pieces.collect()}
    ends = Counter()
    for row in sorted(plan.collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id] and len(ids[row.piece_id]) == 2 * row.length
        ends[row.sequence_id] += row.length
        documents[row.doc_id].append((row.start, ids[row.piece_id]))
    for n, text in enumerate(texts):
        whole = np.frombuffer(encoding.encoder(path).whole(text or "") + bytes(4), "<u4").astype("<u2").tobytes()
        assert b"".join(x for _, x in sorted(documents[n])) == whole
    assert sorted(ends) == list(range(len(ends))) and max(ends.values()) <= 1024
    assert sum(ends.values()) > 0.9 * 1024 * len(ends)
    joined = packing.packed_sequences(plan, pieces).collect()
    assert {row.sequence_id: len(row.ids) // 2 for row in joined} == dict(ends)
    assert packing.pack_with_end_ids(frame(spark, texts).limit(0)).count() == 0


def test_benchmark_passages_match_a_sliding_search(spark):
    items = [prose(20), prose(35), "tiny item", None, "", prose(12)]
    texts = [None, "", prose(100), prose(40) + ", " + items[0].upper() + "! " + prose(30), items[1].replace(" ", "\n"),
             prose(9) + " tiny, ITEM " + prose(9), " ".join(items[1].split()[:33]) + " other words", items[5] + " " + items[0]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_passages(frame(spark, texts), benchmark).collect()}
    assert set(found) == {(3, 0), (4, 1), (5, 2), (6, 1), (7, 5), (7, 0)}
    assert found[6, 1] == pytest.approx(29 / 33)
    assert decontamination.benchmark_passages(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_fingerprint_blocks_find_all_within_the_radius():
    sets = [RNG.integers(0, 1 << 63, 20).astype(np.uint64) for _ in range(400)]
    items = decontamination.Items(list(range(400)), sets, 5)
    prints = items.prints[:50] ^ np.uint64(0b1011)
    window, item = items.within_radius(prints)
    near = np.bitwise_count(prints[:, None] ^ items.prints[None]) <= decontamination.RADIUS
    assert set(zip(window.tolist(), item.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


# A page made up for this test.
PAGE = """<html><head><title>Site</title><script>var x = "<p>no</p>";</script></head><body><header><h1>Site</h1></header>
<div id="cookie-notice"><p>We use cookies, many of them, on all pages.</p></div><div class="content"><div class="post"><h1>Head</h1>
<p>First, a long paragraph, with commas, and text that goes on   for a while.</p><p>Second &amp; last&nbsp;one, also
long enough, with commas.<ul><li>One<li>Two</ul></div><div class="comments"><p>Great post, thanks, I loved it, really, a lot, yes.</p></div></div>
<aside><p>Related, stuff, here</p></aside><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "plain", "x"), (5, "u", "<p>a <b>b<p>c", "x"),
                                   (None, "u", PAGE, "x")], "page_id long, url string, html string, text string")
    found = {row.page_id: row.text for row in extraction.extract_main_text(pages).collect()}
    assert found == {1: "Head\nFirst, a long paragraph, with commas, and text that goes on for a while.\n"
                        "Second & last one, also long enough, with commas.\nOne\nTwo", 2: "", 3: "", 4: "plain", 5: "a b\nc"}


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><div>{}</div></body>', '<body class="sidebar"><article class="post comments">{}</article></body>',
    '<div class="no-sidebar post">{}</div><div class="sidebar"><p>Other, short</p></div>'])
def test_names_of_the_page_do_not_hide_its_article(page):
    assert extraction.main_text(page.format("<p>A paragraph, with commas, of the article.</p>")) == "A paragraph, with commas, of the article."


def test_headline_and_lead_beside_the_body_are_kept():
    body = "<p>A long paragraph, with commas, and more, of the article's body.</p>" * 4
    page = f'<article><h1>Headline</h1><p>The lead.</p><p><a href="/">All news</a></p><div class="body">{body}</div></article>'
    assert extraction.main_text(page).split("\n")[:3] == ["Headline", "The lead.", "A long paragraph, with commas, and more, of the article's body."]


def test_links_inside_the_article_are_kept():
    text = "<p>A long paragraph, with commas, and more, of the article.</p>"
    page = f'<article>{text}<h2><a href="/a">Linked heading</a></h2>{text}<ul><li><a href="/b">Linked item</a></ul></article>'
    assert extraction.main_text(page).split("\n")[1::2] == ["Linked heading", "Linked item"]


# Turns made up for this test; some forge the template's control strings.
TURNS = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\/s> [INST]<s>"), (2, 0, None, None), (2, 1, "assistant", ""),
         (3, 1, "assistant", "b é"), (3, 0, "assistant", "a\n"), (3, 2, "tool</s>", "c"), (None, 0, "user", "x")]


LONG = "<p>A long paragraph, with commas, and more, of the article's body.</p>" * 9


@pytest.mark.parametrize("region", ["article", "main"])
@pytest.mark.parametrize("part", ["<section><p>Closing words.</p></section>", "<ul><li>An item</li></ul>", "<blockquote>A quote</blockquote>"])
def test_all_parts_of_an_article_are_kept(region, part):
    page = f'<div id="top">Site name</div><{region}><div class="body">{LONG}</div>{part}</{region}><div>Some more links</div>'
    text = extraction.main_text(page).split("\n")
    assert len(text) == 10 and text[-1] in ("Closing words.", "An item", "A quote")


@pytest.mark.parametrize("comments", [
    f'<div class="comments-area">{LONG}</div>', f'<div id="comments">{LONG}</div>', f"<div>{LONG}</div>",
    f'<section class="user-comments"><article class="comment">{LONG}</article></section>', f'<article class="comment-body">{LONG}</article>'])
def test_reader_comments_never_win(comments):
    assert extraction.main_text(f"<article><h1>News</h1><p>Short, but the article.</p></article>{comments}") == "News\nShort, but the article."


def test_language_model_counts_rare_words_once_a_row(spark, monkeypatch):
    """Against plain counts, with words that are looked up by a join and repeated rows."""
    monkeypatch.setattr(language_model, "COMMON_WORDS", 4)
    texts = ["a a a b c", "a b", "d", None, "a zz D b", "a zz D b"]
    documents = spark.createDataFrame([(min(i, 4), t) for i, t in enumerate(texts)], "doc_id long, text string")
    training = [w.lower() for t in texts[:4] for w in [*(t or "").split(), "<end>"]]
    counts = {w: training.count(w) for w in training}
    found = language_model.score_texts(documents, documents.where("doc_id < 4")).collect()
    expected = []
    for i, t in enumerate(texts):
        words = [w.lower() for w in [*(t or "").split(), "<end>"]]
        score = sum(math.log10((counts.get(w, 0) + 1) / (len(training) + len(counts) + 1)) for w in words)
        expected.append((min(i, 4), len(words), sum(w in counts for w in words), round(score, 9)))
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 9)) for r in found) == sorted(expected)


@pytest.mark.parametrize("common_runs", [1 << 21, 64])
def test_language_model_keeps_rare_contexts(spark, monkeypatch, common_runs):
    """Against chances by their definition, of a corpus in which most contexts are rare."""
    monkeypatch.setattr(language_model, "COMMON_RUNS", common_runs)
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(400)) for _ in range(60)] + ["", None, "abc é", "zebra", "aaa bbb"]
    size, edge = language_model.ORDER, language_model.EDGE
    seen = defaultdict(Counter)

    def steps(text):
        data = [edge] * size + list((text or "").encode()) + [edge]
        return [(tuple(data[k - size:k]), data[k]) for k in range(size, len(data))]

    for context, byte in (step for text in texts[:62] for step in steps(text)):
        for k in range(size + 1):
            seen[context[k:]][byte] += 1

    @functools.cache
    def chances(context):
        shorter = chances(context[1:]) if context else [1 / 256] * 256
        counts = seen.get(context)
        if not counts:
            return shorter
        whole, left = counts.total() + len(counts), sum(p for byte, p in enumerate(shorter) if byte not in counts)
        return [counts[byte] / whole if byte in counts else len(counts) / whole * p / left for byte, p in enumerate(shorter)]

    documents = frame(spark, texts)
    found = {r.doc_id: r.score for r in language_model.score_texts(documents, documents.where("doc_id < 62")).collect()}
    for n, text in enumerate(texts):
        assert found[n] == pytest.approx(sum(math.log10(chances(context)[byte]) for context, byte in steps(text)))
