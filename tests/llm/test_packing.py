import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from dayledger.llm.packing import default_tokenizer, pack
from texts import ODD, documents, sentence


def test_pieces_rebuild_every_document(spark):
    rng = random.Random(1)
    texts = [*ODD, *[sentence(rng, rng.randint(1, 300)) for _ in range(40)], "it's 'll <|endoftext|> a.b, (c)!?"]
    pieces = pack(documents(spark, texts), default_tokenizer(), length=128).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {k + 1: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}
    next_start, sequences = dict.fromkeys(ids, 0), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = ids[p.doc_id][p.start:p.start + p.length]
        assert (p.start, p.doc_tokens, len(own)) == (next_start[p.doc_id], len(ids[p.doc_id]), p.length)
        assert p.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        next_start[p.doc_id] += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert next_start == {k: len(v) for k, v in ids.items()}
    for number, parts in sequences.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 128 or number == max(sequences)


def test_no_documents(spark):
    assert pack(documents(spark, []), default_tokenizer()).count() == 0
