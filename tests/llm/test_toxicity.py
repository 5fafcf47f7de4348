"""Learning which sentences offend from labels of whole documents."""

import numpy as np

from vitalwatch.llm import toxicity


def test_training_on_both_labels_finds_the_offending_sentence(spark):
    rng = np.random.default_rng(4)
    calm = [f"word{i}" for i in range(60)]
    sentence = lambda: " ".join(rng.choice(calm, 8)) + "."
    rows, labels = [(900, None), (901, "")], [(900, 0), (None, 1), (901, None)]
    for i in range(300):
        own = [sentence() for _ in range(5)]
        if i % 3 == 0:
            own[i % 5] = f"you {rng.choice(['grublike', 'mudfaced'])} {calm[i % 60]}."  # insults made up for the test
        rows.append((i, " ".join(own)))
        labels.append((i, int(i % 3 == 0)))
    rows += [(500, rows[2][1])]  # a copy labelled otherwise: the higher label counts
    labels += [(500, 0)]
    documents = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, judged string")
    model = toxicity.fit(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r.doc_id: r for r in toxicity.scored(documents, model).collect()}
    assert all(found[i].predicted == (i % 3 == 0) for i in range(300)) and found[500].predicted == 1
    assert all(found[i].offending == ([i % 5] if i % 3 == 0 else []) for i in range(300))
    assert {found[900].predicted, found[901].predicted} == {0} and found[0].judged == "kept"


def test_sentences_without_known_words_may_be_counted_instead_of_listed():
    toxic = np.array([True, False, True, False])
    words, sentence = np.array([0, 1, 0]), np.array([0, 1, 2])
    short = toxicity.trained(words, sentence, np.array([0, 1, 2]), np.array([2, 0, 1, 3]), toxic)
    listed = toxicity.trained(words, sentence, np.array([0, 1, 2, 0, 0, 2, 3, 3, 3]), np.zeros(4), toxic)
    np.testing.assert_allclose(short[0], listed[0], rtol=1e-6)
    assert abs(short[1] - listed[1]) < 1e-6
