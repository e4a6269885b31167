"""Encoding for token files takes bounded memory, however many different words a corpus has."""

import itertools
import string
import sys
from types import SimpleNamespace

import pyarrow as pa

from geoevents.llm import encoding, token_files


def test_kept_words_take_little_memory(monkeypatch):
    monkeypatch.setattr(encoding, "_encoders", {})
    monkeypatch.setattr(token_files.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    path = encoding.tokenizer_file("word_bpe_49k.json")
    # Made-up words, all different.
    words = map("".join, itertools.product(string.ascii_lowercase, repeat=5))
    texts = [" ".join(itertools.islice(words, 1000)) for _ in range(650)]
    batches = (pa.RecordBatch.from_pydict({"doc_id": [n], "text": [text]}) for n, text in enumerate(texts))
    assert sum(len(batch) for batch in token_files.tokenize(path, 1)(batches)) == 650
    encoder = encoding.encoder(path)
    kept = [encoder, encoder.older, encoder.parts, encoder.older_parts]
    assert sum(sys.getsizeof(words) for words in kept) + sum(sys.getsizeof(word) + sys.getsizeof(ids) for words in kept for word, ids in words.items()) < 120e6
