"""The quality rules tell sentences from the same words in random order."""

import random

import numpy as np

from ordermart.llm import quality


def sentence(pick):
    """A made-up sentence of a small grammar, with words that hardly repeat."""
    noun, verb = ("".join(pick.choice(["ba", "ke", "li", "mo", "nu", "ra", "ti"]) for _ in range(4)) for _ in range(2))
    return pick.choice([f"The {noun} will {verb} it.", f"A {noun} of the {verb} is here.", f"She had {verb}, and the {noun} was there."])


def test_shuffled_words_are_rejected_and_sentences_kept(spark):
    pick = random.Random(1)
    texts = [" ".join(sentence(pick) for _ in range(25)) for _ in range(420)]
    shuffled = [" ".join(pick.sample(words, len(words))) for words in (text.split() for text in texts[400:])]
    rows = [(i, text, "aa") for i, text in enumerate([*texts[:400], *shuffled])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = quality.with_verdict(quality.materialize(quality.score_documents(docs), "scored"))
    assert not found.where("base_failed").count()
    assert {r.doc_id for r in found.where("kept").collect()} == set(range(400))


def test_words_and_their_classes(spark):
    # Made up: a thousand words, of which one is there twice; the second language has no word.
    words = ["often", "often", "Often", *(f"w{i}" for i in range(997))]
    docs = spark.createDataFrame([(" ".join(words[:500]), "a"), (" ".join(words[500:]), "a"), (" ", "b"), (None, None)], "text string, lang string")
    found = quality.frequent_words(docs)
    assert found["b"] == {} and found[""] == {} and found["a"][b"often"] >= 4
    classes = quality.WordClasses([b"the"])
    assert classes.numbers("the rare Rare rare. Rare! Éa éa".encode()).tolist() == [4, 0, 1, 2, 3, 1, 0]
    assert classes.pairs(b" the  Rare\nthe").tolist() == [(4 << 10) + 1, (1 << 10) + 4]
    assert classes.pairs(b"one").tolist() == classes.pairs(b"").tolist() == []


def test_word_order_ignores_what_only_the_text_itself_has():
    classes = quality.WordClasses([b"a", b"b", b"c"])
    texts = [b"a b a b a b", b"a b c", b"c c c c"]
    codes, counts = np.unique(np.concatenate([classes.pairs(t) for t in texts]), return_counts=True)
    model = quality.KneserNey(codes, counts, 2, 10)
    for text, shared in ((texts[1], [True, False]), (texts[2], [False])):
        grams, own = np.unique(classes.pairs(text), return_counts=True)
        without = model.log_probability_without(grams, quality.occurrences(grams, own, 2, 10))
        assert (without == model.log_probability(grams)).tolist() == shared
    assert quality.word_order(b"a", classes, model) is None
