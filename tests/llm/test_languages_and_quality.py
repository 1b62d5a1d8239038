"""Language profiles and the quality model on made-up texts, with held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import language_id, quality
from tidewater.session import job_folder

SYLLABLES = {"north": ["sk", "ik", "og", "jeg", "ud"], "south": ["la", "que", "ció", "os", "re"], "east": ["иш", "ова", "не", "ст", "ть"]}


def made_text(rng: random.Random, lang: str, words: int) -> str:
    """Invented words of a few syllables."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_languages(spark):
    rng = random.Random(0)
    rows = [(k, made_text(rng, lang, rng.randrange(5, 60)), lang) for k, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    docs = spark.createDataFrame(rows + [(900, None, "north"), (901, "x", None), (902, "12 !", "south")], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs.where("doc_id % 3 > 0"))
    assert profiles.languages == sorted(SYLLABLES)
    found = docs.where("doc_id % 3 = 0 or doc_id >= 900").withColumn("found", language_id.identify("text", profiles)).collect()
    right = [r.found.lang == r.lang for r in found if r.doc_id < 900]
    assert sum(right) > 0.97 * len(right)
    assert {r.doc_id: r.found.lang for r in found if r.doc_id in (900, 902)} == {900: "und", 902: "und"}
    assert all(0 <= r.found.score <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("a text", None), (None, "xx")], "text string, lang string")
    profiles = language_id.learn_profiles(docs)
    assert profiles.languages == []
    assert {(r[0].lang, r[0].score) for r in docs.select(language_id.identify("text", profiles)).collect()} == {("und", 0.0)}


def test_text_vectors_do_not_depend_on_neighbours():
    texts = ["", "a", "Ab c", "ÀÉ x", "日本語", "hello, world " * 50]
    together = language_id.text_vectors(pa.array(texts))
    for text, vector in zip(texts, together):
        assert np.allclose(language_id.text_vectors(pa.array([text]))[0], vector, atol=1e-5)
    assert not together[0].any() and np.allclose(np.linalg.norm(together[1:], axis=1), 1, atol=1e-5)


def plain_kneser_ney(texts):
    """A function from (two characters, next one) to its probability, by the textbook, with dictionaries."""
    counts = Counter()
    for text in texts:
        padded = ["", "", *text]
        counts.update(tuple(padded[k : k + 3]) for k in range(len(text)))
    levels = [counts]
    for _ in range(2):
        levels.append(Counter(gram[1:] for gram in levels[-1]))
    letters = len(levels[2])

    def discount(level, n):
        t = [max(sum(v == k for v in level.values()), 1) for k in (1, 2, 3, 4)]
        k = min(n, 3)
        return min(max(k - (k + 1) * t[0] / (t[0] + 2 * t[1]) * t[k] / t[k - 1], 0), k)

    def probability(context, letter):
        level = levels[2 - len(context)]
        lower = probability(context[1:], letter) if context else 1 / (letters + 1)
        after = {gram: n for gram, n in level.items() if gram[:-1] == context}
        if not after:
            return lower
        n, total = level.get((*context, letter), 0), sum(after.values())
        return ((n - discount(level, n)) if n else 0) / total + sum(discount(level, m) for m in after.values()) / total * lower

    return probability


@pytest.mark.parametrize("model_rows", [1 << 20, 40])
def test_perplexity_equals_the_textbook(spark, monkeypatch, model_rows):
    monkeypatch.setattr(quality, "MODEL_ROWS", model_rows)
    rng = random.Random(3)
    learned = ["".join(rng.choices("abcдé 語", [9, 5, 3, 3, 2, 6, 1], k=rng.randrange(1, 40))) for _ in range(30)]
    probability = plain_kneser_ney(learned)
    alphabet = sorted(set("".join(learned))) + ["unknown"]
    for context in [("a", "b"), ("", ""), ("語", "語"), ("x", "a")]:
        assert abs(sum(probability(context, letter) for letter in alphabet) - 1) < 1e-9
    texts = learned[:5] + ["abc", "x", "aXb語", "a", "", None, "abc"]
    path = job_folder(spark, "test-perplexity")
    quality.kneser_ney(quality.gram_counts(spark.createDataFrame([(t,) for t in learned], "text string"))).write.parquet(f"{path}/model")
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r.perplexity for r in quality.perplexities(rows, spark.read.parquet(f"{path}/model"), f"{path}/scored").collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        if not text:
            assert found[k] is None
            continue
        padded = ["", "", *text]
        logs = [math.log10(probability(tuple(padded[i : i + 2]), padded[i + 2])) for i in range(len(text))]
        assert found[k] == pytest.approx(10 ** (-sum(logs) / len(text)), rel=1e-9)


def test_letter_junk_is_told_from_text_in_any_script(spark):
    # Junk made up for the test: every letter of an ordinary text is replaced by a random one of its alphabet.
    rng = random.Random(8)
    good = [(k, made_text(rng, "east", 80), "east") for k in range(1000)]
    junk = [(1000 + k, "".join(c if c == " " else rng.choice("абвгдежзиклмнопрстуфхцчшщьюя") for c in text), "east") for k, text, _ in good[:50]]
    kept = {r.doc_id: r.keep for r in quality.classify(spark.createDataFrame(good + junk, "doc_id long, text string, lang string"), spark.range(0, 1000, 2).toDF("doc_id")).collect()}
    assert not any(kept[k] for k in range(1000, 1050)) and sum(kept[k] for k in range(1, 1000, 2)) >= 0.98 * 500


def test_junk_is_told_from_text(spark):
    rng = random.Random(4)
    good = [(k, made_text(rng, "south", 80), "south") for k in range(200)]
    junk = [(k, " | ".join(made_text(rng, "south", 1).upper() for _ in range(60)), rng.choice(["south", None])) for k in range(200, 260)]
    docs = spark.createDataFrame(good + junk + [(300, None, None), (301, "", "south")], "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(k,) for k in range(0, 200, 2)] + [(0,), (None,), (300,)], "doc_id long")
    kept = {r.doc_id: r.keep for r in quality.classify(docs, trusted).collect()}
    assert len(kept) == 262 and sum(kept[k] for k in range(1, 200, 2)) >= 95
    assert not any(kept[k] for k in range(200, 302) if k in kept)


def test_without_trusted_text(spark):
    docs = spark.createDataFrame([(1, "some text", "xx"), (2, None, "xx")], "doc_id long, text string, lang string")
    found = quality.classify(docs, docs.where("false")).collect()
    assert {r.doc_id: (r.threshold, r.keep) for r in found} == {1: (None, True), 2: (None, False)}
