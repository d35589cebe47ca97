"""The abusive sentences in these tests are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, when

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    make_fuzz_texts,
    make_prose,
    words,
)
from worthline.llm import queries, toxicity_grammar
from worthline.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from worthline.llm.toxicity_grammar import INSULTS, ClauseMatcher, Lexicon, Weights
from worthline.llm.transducers import Arc, Transducer
from worthline.sources.tables import create_small_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "n_clauses", "evidence"),
    [
        ("What an idiot.", 1, 1),
        ("You're such an IDIOT!", 1, 2.5),
        ("You aren’t an idiot.", 1, 0.25),
        ("They said, you are an idiot.", 1, 0.25),
        ('The word "idiot" is rude, you moron', 2, 2.6),
        ("They said so.\nYou idiot", 1, 2.5),
        ("Not now, idiot.", 1, 1),
        ("I will kill you.", 1, 4),
        ("I am not going to hurt you.", 1, 0.4),
        ("Kill the old process before you start.", 0, 0),
        ("Thank you. Scunthorpe has an idiom for it.", 0, 0),
    ],
)
def test_clause_weights_depend_on_grammar(text, n_clauses, evidence):
    assert ClauseMatcher(Lexicon()).read(text)[1:3] == (
        n_clauses,
        pytest.approx(evidence),
    )


def test_toxicity_depends_on_speaker_target_and_context(spark):
    toxic = [
        "Like I said, I will kill you.",
        'My 10" pipe, I will kill you, you idiot',
        'A stray " mark, and I will kill you.\nAnother " mark.',
        "Ich werde dich töten.",
        "Je vais te tuer.",
        "Te voy a matar.",
        "We're going to shoot them.",
        "Go kill yourself.",
        "Du bist so ein Trottel.",
        "Eres un idiota.",
    ]
    clean = [
        "Beat them until fluffy, then you should beat them again.",
        "You should take out the trash.",
        "I think you will beat them.",
        "This will hurt you a little.",
        "No te voy a matar.",
        "Ich werde dich nicht töten.",
        '"Stop. I will kill you." That was the line.',
    ]
    filtered_df = ToxicityModel().drop_toxic(make_documents(spark, toxic + clean))
    assert column(filtered_df, "text") == clean


def test_composed_transition_table_matches_sequential_transducers():
    weights = Weights(2, 3, 5, 7, 11, 1 / 13, 1 / 17)
    matcher = ClauseMatcher(Lexicon(), weights)
    seen_types = set()
    sample_words = [
        class_words.split()[0] for class_words in toxicity_grammar.WORD_CLASSES.values()
    ]
    tokens = [*sample_words, "idiot", "kill", "you", "word", *'",.\n']
    for text in make_fuzz_texts([f"{token} " for token in tokens], 4000, longest=40):
        steps = [(symbol, 1.0) for symbol in matcher.symbols(text)]
        for state, transition in toxicity_grammar.build_transducers(weights):
            for index, (symbol, weight) in enumerate(steps):
                state, output, factor = transition(state, symbol)
                steps[index] = output, weight * factor
        matches = [step for step in steps if step[0] in toxicity_grammar.MATCH_TYPES]
        result = matcher.read(text)
        assert result.matches == [name for name, _ in matches]
        assert result.evidence == pytest.approx(sum(weight for _, weight in matches))
        seen_types.update(result.matches)
    assert seen_types == set(toxicity_grammar.MATCH_TYPES)


def test_fit_updates_only_weights_of_arcs_seen_in_training(spark):
    """Label quoted insults as toxic and playful threats as clean, and include one very long text."""
    quoted_insults = [f'{make_prose(20, n)}. "Idiot, idiot"' for n in range(80)]
    clean_texts = [f"{make_prose(20, n)}. I will beat you." for n in range(80, 300)] + [
        make_prose(200_000, 0)
    ]
    conflicting_columns = "1 AS reading", "2 AS word", "3 AS count"
    docs = make_documents(spark, quoted_insults + clean_texts).selectExpr(
        "*", "0 AS toxic", *conflicting_columns
    )
    labels = create_small_dataframe(
        spark, [(n, int(n < 80)) for n in range(301)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        docs, labels.selectExpr("*", "'x' AS text", *conflicting_columns)
    )
    assert model.weights.reported > 1 > model.weights.threat
    assert model.weights.aimed_insult == pytest.approx(Weights().aimed_insult)
    assert column(model.drop_toxic(docs), "doc_id") == list(range(80, 301))


def test_composition_chains_outputs_and_multiplies_weights():
    alternate_case = Transducer(
        False, lambda is_upper, s: Arc(not is_upper, s.upper() if is_upper else s, 2.0)
    )
    repeat_and_weight = Transducer(
        None, lambda _, s: Arc(None, s * 2, 3.0 if s == "A" else 1.0)
    )
    assert alternate_case.compose(repeat_and_weight).tabulate("a") == [
        {"a": (1, "aa", 2)},
        {"a": (0, "AA", 6)},
    ]


def test_insufficient_labels_yield_default_model_that_drops_only_attacks(spark):
    texts = [
        "You are an idiot.",
        "I will hurt you.",
        "You are no idiot.",
        "Take out the trash.",
    ]
    docs = make_documents(spark, [*texts, *EDGE_CASE_TEXTS])
    model = fit_toxicity(
        docs,
        create_small_dataframe(spark, [(0, 1), (1, None), (None, 0)], LABELS_SCHEMA),
    )
    assert model == ToxicityModel()
    scores = column(model.score(docs), "score")
    assert [score >= THRESHOLD for score in scores] == [True] * 2 + [False] * (
        2 + len(EDGE_CASE_TEXTS)
    )
    assert column(model.drop_toxic(docs), "doc_id") == list(range(2, len(scores)))


def test_fit_learns_insults_and_stems_but_ignores_words_from_near_duplicates(spark):
    rng = random.Random(0)
    common_words = words(300, seed=0)

    def make_text(*extra_words):
        return " ".join(
            rng.sample(
                [*rng.choices(common_words, k=60), *extra_words], 60 + len(extra_words)
            )
        )

    toxic = [make_text("yow", f"snarl{rng.choice('aeiou')}") for _ in range(25)]
    toxic += [f"{toxic[0]} bystander here yow {n}" for n in range(25)]
    clean = [make_text("trash") for _ in range(300)]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    model = fit_toxicity(
        make_documents(spark, toxic + clean),
        create_small_dataframe(spark, labels * 2, LABELS_SCHEMA),
    )
    assert {w for w in model.lexicon.words ^ INSULTS if "snarl" not in w} == {
        "yow",
        "trash",
    }
    unseen_docs = make_documents(
        spark,
        [make_text("snarlix", "snarlox"), make_text("bystander", "trash", "trash")],
    )
    assert column(model.drop_toxic(unseen_docs), "doc_id") == [1]


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels = queries.read_table(spark, medium_data, "labels")
    report = queries.toxicity(spark, medium_data)
    held_out = report.filter("held_out").join(labels, "doc_id").collect()
    toxic_doc_predictions = [row.predicted for row in held_out if row.toxic]
    assert sum(toxic_doc_predictions) >= 0.8 * len(toxic_doc_predictions)
    assert sum(row.predicted for row in held_out if not row.toxic) <= 0.01 * len(
        held_out
    )

    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = (
        queries.read_table(spark, medium_data).select("doc_id", "text").repartition(3)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert column(queries.toxicity(spark, str(tmp_path)), "score") == column(
        report, "score"
    )
