"""Long passages, and token counts when a worker can remember little.  All texts are made up for the test."""

import random

import pytest
from tokenizers import Tokenizer

from herdsense.llm import tokens
from herdsense.llm.decontamination import find_passages
from herdsense.llm.tokens import PieceEncoder, default_tokenizer
from herdsense.llm.words import texts


def test_a_passage_is_as_long_as_the_texts_agree(spark):
    rng = random.Random(9)
    item = [f"w{rng.randrange(10**6)}" for _ in range(700)]
    other = [f"v{rng.randrange(10**6)}" for _ in range(900)]
    copied = list(item[100:600])
    for i in range(40, 500, 60):
        copied[i] = "changed"
    docs = [(1, other[:300] + copied + other[300:]), (2, item), (3, other), (None, copied), (1, other[:5])]
    docs = spark.createDataFrame([(i, " ".join(w), "x") for i, w in docs], "doc_id long, text string, item_text string").repartition(3)
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item[:3])), (7, " ".join(item))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in find_passages(docs, bench).collect()}
    assert got == {(1, 7): (300, 500, 492), (2, 7): (0, 700, 700), (None, 7): (0, 500, 492), (2, 8): (0, 3, 3)}


@pytest.mark.parametrize("memory", [0, 300, 1 << 24])
def test_tokens_do_not_depend_on_what_is_remembered(monkeypatch, memory):
    import pyarrow as pa

    monkeypatch.setattr(tokens, "REMEMBERED", memory)
    encoder, tokenizer, rng = PieceEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer()), random.Random(2)
    for _ in range(6):
        rows = [" ".join(str(rng.randrange(500)) for _ in range(rng.randrange(200))) for _ in range(5)]
        rows += ["".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(3000)), None, ""]
        expected = [tokenizer.encode(r or "", add_special_tokens=False).ids for r in rows]
        source = texts(pa.array(rows))
        ids, count = encoder.encode(source)
        assert ids.tolist() == [i for e in expected for i in e] and count.tolist() == [len(e) for e in expected]
        assert encoder.lengths(source).tolist() == count.tolist()
        assert encoder.size <= memory and encoder.ids.nbytes <= 4 * memory
