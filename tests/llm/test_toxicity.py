import random
from collections import Counter

import pytest

from martwright.llm.toxicity import ToxicityModel, toxicity_scores
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_labels, generate_text
from tests.support import collect_rows

# Invented words used as placeholder insults.
INSULTS = ("grobnak", "skullyx", "zorch")
# 20,000 words with no toxicity signal. Random text would contain words that a model trained on so few examples
# associates with toxicity by chance.
CLEAN_TEXT = ". ".join(["Nothing here offends anyone"] * 5000)


def make_toxicity_sample(seed):
    """Return a generated text and its single toxic sentence, or None for the sentence if the text is clean."""
    rng = random.Random(seed)
    sentences = [
        generate_text(rng.randint(3, 12), f"{seed}/{i}").replace(".", "")
        for i in range(8)
    ]
    if seed % 5:
        return ". ".join(sentences), None
    sentences[3] = (
        f"{sentences[3]} {rng.choice([str.upper, str.lower])(rng.choice(INSULTS))} ba"
    )
    return ". ".join(sentences), sentences[3]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with many near-duplicates of one toxic text, whose benign words must not be learned as toxic."""
    near_duplicates = [
        f"{make_toxicity_sample(0)[0]}. Innocent bystanders {i}" for i in range(200)
    ]
    texts = [*(make_toxicity_sample(i)[0] for i in range(400)), *near_duplicates]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(600)]
    edge_case_labels = [
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9006, 0),
        (9006, 0),
        (None, 1),
        (12345, 1),
    ]
    return ToxicityModel.fit(
        make_documents(spark, [*texts, *EDGE_CASE_ROWS]),
        make_labels(spark, labels + edge_case_labels),
    )


def test_detects_unseen_toxic_documents_and_their_spans(spark, model):
    cases = {doc_id: make_toxicity_sample(doc_id) for doc_id in range(1000, 1100)} | {
        1: ("Innocent bystanders", None)
    }
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in cases.items()]
    )
    for doc_id, score, spans in model.score(docs).collect():
        text, sentence = cases[doc_id]
        assert (score >= 0.7) == bool(sentence)
        assert [text[span.start : span.end] for span in spans] == [sentence] * bool(
            sentence
        )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (_, leak, _), (_, score, spans) = collect_rows(
        model.score(make_documents(spark, ["", "Ba zorch! Go fi.\nSkullyx de"]))
    )
    assert 1 - score == pytest.approx(
        (1 - leak) * (1 - spans[0].score) * (1 - spans[1].score), abs=1e-12
    )


def test_edge_case_rows_score_low_and_insult_at_end_of_long_text_is_detected(
    spark, model
):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, f"{generate_text(120_000, 'long')} zorch")]
    )
    scores = collect_rows(model.score(docs), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score > 0.1] == [1]
    assert collect_rows(model.drop_toxic(docs)) == collect_rows(
        make_documents(spark, EDGE_CASE_ROWS)
    )


def make_text_with_insults(seed, num_insults, num_clean_words=60):
    """Generate clean text followed by `num_insults` sentences that end in the same insult."""
    toxic_sentences = (
        generate_text(3, f"{seed}/{i}") + " zorch" for i in range(num_insults)
    )
    return ". ".join([generate_text(num_clean_words, f"mild/{seed}"), *toxic_sentences])


@pytest.fixture(scope="module")
def doubting_model(spark):
    """Fit a model on data where the only insult is ambiguous: some non-toxic examples also contain it once."""
    insult_counts = [3] * 40 + [1] * 6 + [0] * 300
    labels_df = make_labels(
        spark, [(doc_id, int(count > 1)) for doc_id, count in enumerate(insult_counts)]
    )
    return ToxicityModel.fit(
        make_documents(
            spark, [make_text_with_insults(*case) for case in enumerate(insult_counts)]
        ),
        labels_df,
    )


def test_ambiguous_word_is_toxic_only_when_repeated_nearby_regardless_of_text_length(
    spark, doubting_model
):
    texts = [
        make_text_with_insults(1000, 1),
        make_text_with_insults(1001, 3),
        make_text_with_insults(1002, 3, 6000),
        make_text_with_insults(1003, 300, 6000),
    ]
    sparse_insults_text = ". ".join(
        make_text_with_insults(seed, 1, 2000) for seed in range(1004, 1007)
    )
    unseen_docs = make_documents(
        spark, [*texts, sparse_insults_text, "Ba zorch", "Ba zorch"]
    ).coalesce(1)
    assert collect_rows(doubting_model.drop_toxic(unseen_docs), "doc_id") == [
        (0,),
        (4,),
        (5,),
        (6,),
    ]


def test_surrounding_clean_text_does_not_change_score_or_flagged_sentences(
    spark, doubting_model
):
    toxic_sentences = ["Ba de zorch", "Go fi zorch", "Hu ka zorch"]
    passage = ". ".join(toxic_sentences)
    texts = [
        passage,
        f"{passage}. {CLEAN_TEXT}",
        f"{CLEAN_TEXT}. {passage}",
        f"{CLEAN_TEXT}. {passage}. {CLEAN_TEXT}",
    ]
    scored_rows = collect_rows(doubting_model.score(make_documents(spark, texts)))
    for text, (_, score, spans) in zip(texts, scored_rows, strict=True):
        assert score >= 0.7 and score == pytest.approx(scored_rows[0][1])
        assert [text[span.start : span.end] for span in spans] == toxic_sentences
    assert collect_rows(
        doubting_model.drop_toxic(make_documents(spark, [CLEAN_TEXT, *texts])), "doc_id"
    ) == [(0,)]


def test_spans_include_sentence_far_from_toxic_passage(spark, doubting_model):
    text = f"Ba de zorch. {CLEAN_TEXT}. {make_text_with_insults(1001, 3)}"
    ((_, score, spans),) = collect_rows(
        doubting_model.score(make_documents(spark, [text]))
    )
    assert (
        score >= 0.7
        and len(spans) == 4
        and text[spans[0].start : spans[0].end] == "Ba de zorch"
    )


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, marks):
    docs = make_documents(spark, ["ba zorch", None] if marks else [])
    model = ToxicityModel.fit(docs, make_labels(spark, marks))
    assert (
        model.drop_toxic(docs).count()
        == model.score(docs).where("score < 0.5").count()
        == len(marks)
    )


@pytest.fixture(scope="module")
def held_out(spark, data_root):
    """Return the confusion matrix for held-out documents as counts keyed by (label, prediction)."""
    data_dir = f"{data_root}/sf0.1"
    scored_df = toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    return Counter(collect_rows(scored_df.where("held_out"), "toxic", "predicted"))


def test_held_out_recall_and_specificity_meet_minimum(held_out):
    assert (
        held_out[1, 1] >= 12 * held_out[1, 0] and held_out[0, 0] >= 200 * held_out[0, 1]
    )


@pytest.mark.xfail(
    reason="Recall is not reached: some insults are too rare to learn from this many labels"
)
def test_held_out_recall_and_specificity_meet_target(held_out):
    assert (
        held_out[1, 1] >= 20 * held_out[1, 0] and held_out[0, 0] >= 200 * held_out[0, 1]
    )
