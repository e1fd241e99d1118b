"""Notice templates against a plain search of every run of words."""

import random
import re

from herdsense.llm.licences import TEMPLATES, build_index, find_licences


def _words(text):
    return re.findall("[0-9a-z]+", text.lower())


def _plain_labels(text, templates):
    words, found = _words(text), set()
    for label, template in templates.items():
        own, length = set(_words(template)), len(_words(template)) * 5 // 4
        if any(10 * len(own & set(words[i : i + length])) >= 9 * len(own) for i in range(len(words))):
            found.add(label)
    return found


def _labels(spark, texts, templates):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_licences(docs, build_index(docs, templates)).collect()
    return [set(r.labels.split(",")) - {""} for r in sorted(rows, key=lambda r: r.doc_id)]


def test_blocks_equal_plain_search(spark):
    rng = random.Random(8)
    templates = {"one": "a b c d e f a g h i j", "two": "c d k l", "three": "m"}
    texts = ["".join(rng.choice("abcdefghijklxyz") + rng.choice([" ", " ", "\n", ", "]) for _ in range(rng.randrange(60))) for _ in range(150)]
    for _ in range(150):  # a template with words replaced and added
        words = rng.choice(list(templates.values())).split()
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words)), rng.choice("abcxyz"))
            words[rng.randrange(len(words))] = rng.choice("defxyz")
        texts.append(" ".join(["x", *words, "y"]))
    expected = [_plain_labels(t, templates) for t in texts]
    assert {label for e in expected for label in e} == set(templates) and [] != [e for e in expected if not e]
    assert _labels(spark, texts, templates) == expected


def test_words_scattered_over_a_long_line_are_no_notice(spark):
    filler = " word" * 100
    scattered = filler.join(["released", " under", " the", " MIT", " license"])
    assert _labels(spark, [scattered, scattered + " released under the MIT license" + filler], TEMPLATES) == [set(), {"mit"}]
