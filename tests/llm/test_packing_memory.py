"""Packing gives an encoder's memory back where other steps need it."""

import weakref
from types import SimpleNamespace

import pyarrow as pa

from geoevents.llm import encoding, packing


def test_packing_frees_its_encoder(monkeypatch):
    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    path = encoding.tokenizer_file("byte_bpe_50k.json")
    kept, left = weakref.ref(encoding.encoder(path)), []
    forget = packing.forget_encoders
    monkeypatch.setattr(packing, "forget_encoders", lambda: (forget(), left.append(kept())))
    pieces = list(packing.cut(path, 0, 8, keep_encoder=False)(iter([pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["a b c"]})])))
    assert sum(len(piece) for piece in pieces) == 1 and left == [None]
