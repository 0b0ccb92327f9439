"""The trained operators: exact recursions, and accuracy on texts kept out of the training."""

import math
import os
import random

import numpy as np
import pytest

from tidemill.llm import language, lattice_lm, quality, toxicity
from tidemill.llm.text import WordTable, tokenizer_file


def _prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_lattice_sums_over_all_segmentations(corpus, odd_rows):
    lattice = lattice_lm.Lattice.from_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    p = dict(zip(lattice.pieces, np.exp(lattice.log_p), strict=True))

    def total(word, start=0):
        if start == len(word):
            return 1.0
        return sum(p[word[start:end]] * total(word, end) for end in range(start + 1, len(word) + 1) if word[start:end] in p)

    words = [b"the", b"ering", "né".encode(), b"x!y", b"a"]
    expected = np.zeros(len(lattice.pieces))
    got = lattice.log_probability(words, expected)
    assert got == pytest.approx([math.log(total(b" " + w)) + lattice.log_stop for w in words])
    assert sum(n * len(x) for n, x in zip(expected, lattice.pieces, strict=True)) == pytest.approx(sum(len(w) + 1 for w in words))

    docs = corpus(*odd_rows)
    rows = lattice_lm.text_scores(docs, docs.where("doc_id = 4"), tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(rows) == len(odd_rows)
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[1].n_tokens, by_id[1].n_known, by_id[1].train_tokens) == (1, 1, 9)  # three texts of two words and an end
    assert by_id[1].base_score == pytest.approx(math.log10(4 / 14))  # the end occurs 3 times among 9 tokens of 4 kinds
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)
    empty = lattice_lm.text_scores(docs, corpus(), tokenizer_file("piece_bpe_32k.model")).collect()
    assert {r.n_known for r in empty} == {0} and all(math.isfinite(r.score) for r in empty)


def test_character_models_tell_languages_apart(corpus, odd_rows):
    rng = random.Random(1)
    kinds = {"aa": ["ba", "do", "ki", "mu"], "bb": ["sch", "ein", "ü", "ung"]}
    made = {lang: [_prose(rng, s, 40) for _ in range(30)] for lang, s in kinds.items()}
    training = corpus(*enumerate(made["aa"][:20]), lang="aa").union(corpus(*enumerate(made["bb"][:20]), lang="bb")).union(corpus((1, None), (2, "x"), lang=None))
    fitted = language.fitted_identifier(training)
    for lang, texts in made.items():
        assert {r.lang_pred for r in language.identified_languages(corpus(*enumerate(texts[20:])), fitted).collect()} == {lang}
    odd = {r.doc_id: r for r in language.identified_languages(corpus(*odd_rows, (9, "12 + 3")), fitted).collect()}
    assert [odd[k].lang_pred for k in (1, 2, 3, 9)] == ["und"] * 4 and odd[5].lang_pred in kinds
    assert not odd[6].accepted
    assert {r.lang_pred for r in language.identified_languages(corpus((1, "word")), language.fitted_identifier(corpus())).collect()} == {"und"}
    model = fitted.models["aa"]
    following = [model.log2_probabilities(language._codes("bab" + c))[0] for c in "abdikmou "]
    assert 0.9 < np.exp2(following).sum() <= 1.0 + 1e-9  # the rest is left for characters never seen
    words = [b"bado", "schü".encode(), b"x", b"12"]
    rows = fitted.word_rows(words)
    for k, lang in enumerate(fitted.languages):
        alone = [-fitted.models[lang].log2_probabilities(language._codes("  " + language._letters(w))).sum() if w != b"12" else 0 for w in words]
        assert rows[:, k] == pytest.approx(alone)
    assert rows[:, -1].tolist() == [5, 5, 2, 0]


def test_word_tables_keep_what_they_have_when_full():
    asked = []

    def sizes(words):
        asked.append(sorted(words))
        return np.array([[len(w), 1] for w in words])

    table = WordTable(2, sizes, limit=3)
    assert table.sums([[b"a", b"bb"], []]).tolist() == [[3, 2], [0, 0]]
    assert table.sums([[b"ccc", b"dddd", b"a", b"a"]]).tolist() == [[9, 4]]
    assert table.sums([[b"a", b"bb", b"ccc", b"dddd"]]).tolist() == [[10, 4]]
    assert len(table.place) == 3 and b"a" not in sum(asked[1:], [])


def test_quality_scores_find_shouting(spark, corpus, odd_rows):
    rng = random.Random(2)
    texts = [(i, t if i % 4 else t.upper().replace(" ", "!! ")) for i, t in ((i, _prose(rng, ["er", "th", "on", "in"], 60)) for i in range(400))]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(corpus(*texts), labels).collect()}
    assert all((scores[i] >= quality.KEEP_SCORE) == (i % 4 > 0) for i in range(300, 400))
    kept = quality.worth_keeping(corpus(*texts), labels)
    assert kept.columns == corpus().columns and kept.count() == 300
    assert all(0 <= r.score <= 1 for r in quality.quality_scores(corpus(*odd_rows), labels).collect())
    assert quality.quality_scores(corpus((1, "a")), labels.limit(0)).first().score == 0.5
    assert quality.quality_scores(corpus(), labels).count() == 0
    x, y = quality.isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]), np.ones(4))
    assert y.tolist() == [0, 0.5, 1]


def test_toxicity_is_learned_from_toxic_and_unlabelled_texts(spark, corpus, odd_rows):
    rng = random.Random(3)
    # "grumblewort" stands in for an insult.
    texts = [(i, _prose(rng, ["er", "th", "on", "in", "sa", "lo"], 40) + (" Grumblewort!" if i % 5 == 0 else "")) for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 350)] + [(2, None)], "doc_id long, label int")
    model = toxicity.fitted_model(corpus(*texts), labels)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(corpus(*texts), model).collect()}
    assert all((scores[i] >= toxicity.TOXIC_SCORE) == (i % 5 == 0) for i in range(350, 500))
    assert all(0 <= r.score < toxicity.TOXIC_SCORE for r in toxicity.toxicity_scores(corpus(*odd_rows), model).collect())
    harmless = toxicity.fitted_model(corpus(*texts), labels.where("label = 0"))
    assert max(r.score for r in toxicity.toxicity_scores(corpus(*texts), harmless).collect()) < toxicity.TOXIC_SCORE
