"""What the toxicity network learns, on made-up insults."""

import random

import numpy as np

from herdsense.llm.labelled import held_out
from herdsense.llm.toxicity import FILTERS, SIZE, WIDTHS, Network, fit_toxicity, score_toxicity


def _wrong(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()
    model = fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    scored = score_toxicity(table, model).join(table, "doc_id").filter(held_out("doc_id", 5, 0)).toPandas()
    return ((scored.score >= 0.5) != scored.toxic).mean()


def test_insults_in_forms_that_no_training_text_holds(spark):
    rng = random.Random(3)
    rows = []
    for i in range(800):
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(3000)}" for _ in range(50)]
        toxic = int(rng.random() < 0.2)
        if toxic:
            words[rng.randrange(50)] = f"grobbel{i}"
        rows.append((i, " ".join(words), "en", toxic))
    assert _wrong(spark, rows) < 0.03


def test_learns_from_long_labelled_texts(spark):
    rng = random.Random(4)
    filler = " ".join(f"w{k}" for k in range(12_000))
    rows = [(i, f"{filler} {'snarf' if toxic else 'hello'} end", "en", toxic) for i in range(150) for toxic in [int(rng.random() < 0.4)]]
    assert len(rows[0][1]) > 1 << 16 and _wrong(spark, rows) < 0.05


def test_filters_take_the_strongest_run_of_words_in_each_text():
    rng = np.random.default_rng(1)
    row = np.repeat([0, 2, 3], [5, 1, 9])  # the second text has no words
    x = rng.normal(size=(len(row), SIZE))
    filters = [rng.normal(size=(w * SIZE + 1, FILTERS)) for w in WIDTHS]
    best, at = Network(np.zeros((0, 2)), filters, np.zeros(1)).pooled(row, x, 4, locate=True)
    for text in range(4):
        words = np.flatnonzero(row == text)
        for k, width in enumerate(WIDTHS):
            for f in range(FILTERS):
                answers = {i: x[i : i + width].ravel() @ filters[k][:-1, f] + filters[k][-1, f] for i in words[: max(len(words) - width + 1, 0)]}
                top = max(answers, key=answers.get, default=-1)
                strongest = max(answers.get(top, 0.0), 0.0)
                assert np.isclose(best[text, k * FILTERS + f], strongest, atol=1e-5)
                assert at[text, k * FILTERS + f] == (top if strongest > 0 else -1)
