"""Tests for toxicity scoring. All insults, misspellings and surrounding sentences are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beanmart.llm import lexicon
from beanmart.llm.lexicon import NO_TERM, LexiconAutomaton, max_edit_distance
from beanmart.llm.toxicity import Term, ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import collect_sorted, numbered_documents, prose

MODEL = ToxicityModel(
    [Term("idiot"), Term("worthless"), Term("oaf")], ordinary_words=["idiom"]
)

# Maps each text to its expected (predicted, n_hits, n_misspelled, n_quoted).
CASES = {
    "What an IDIOT!": (1, 1, 0, 0),
    "Get lost,idiiot": (1, 1, 1, 0),
    "what an idoit": (1, 1, 1, 0),
    "you are wrthles": (1, 1, 1, 0),
    "an id*ot and an idot": (1, 2, 2, 0),
    "an 1d!0t and an 04f": (1, 2, 0, 0),
    "an oak, a loaf, an idiom and the year 1907": (0, 0, 0, 0),
    'The post read "what an idiot." and was removed': (0, 1, 0, 1),
    "The sign had “you worthless idiot” on it": (0, 2, 0, 2),
    "The word idiot comes from Greek": (0, 1, 0, 0),
    'They say "hello" but that idiot says "bye"': (1, 1, 0, 0),
    'A lone " does not excuse an idiot': (1, 1, 0, 0),
    'A text may end on " said': (0, 0, 0, 0),
    'idiot starts the next one "': (1, 1, 0, 0),
}


def edit_distance(source: str, target: str) -> int:
    """Return the optimal string alignment distance (Levenshtein plus adjacent transpositions)."""
    rows = [list(range(len(target) + 1))]
    for i, source_char in enumerate(source):
        prev_row, row = rows[-1], [i + 1]
        for j, target_char in enumerate(target):
            is_swap = (
                i and j and (source[i - 1], source_char) == (target_char, target[j - 1])
            )
            swap_costs = [rows[-2][j - 1] + 1] if is_swap else []
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    *swap_costs,
                )
            )
        rows.append(row)
    return rows[-1][-1]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), max_size=8),
    st.lists(st.text("abé😀", max_size=12)),
)
def test_automaton_matches_reference_edit_distance(terms, words):
    words += [
        variant
        for term in terms
        for variant in (term, term[1:], f"{term[:2]}x{term[3:]}", f"x{term}a")
    ]
    words += [
        word[:i] + word[i : i + 2][::-1] + word[i + 2 :]
        for word in words
        for i in (0, 3)
    ]
    term_ids, edits = LexiconAutomaton(terms).match(pa.array(words, pa.string()))
    for word, actual in zip(words, zip(edits, term_ids, strict=True), strict=True):
        distances = [
            (edit_distance(word, term), term_id) for term_id, term in enumerate(terms)
        ]
        candidates = [
            (dist, term_id)
            for dist, term_id in distances
            if dist <= max_edit_distance(terms[term_id])
        ]
        assert actual == min(candidates, default=(0, NO_TERM))


def test_stem_matches_any_suffix_but_requires_exact_prefix():
    expected = {
        "idiot": 0,
        "idoit": 0,
        "idiots": 1,
        "idiotically😀": 1,
        "idoitic": NO_TERM,
        "idi": NO_TERM,
        "oaf": 2,
    }
    term_ids, _ = LexiconAutomaton(["idiot", "idiot*", "oaf*"]).match(
        pa.array(list(expected))
    )
    assert term_ids.tolist() == list(expected.values())


def test_automaton_results_are_unchanged_after_state_eviction(monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_STATES", 3)
    automaton = LexiconAutomaton(["idiot", "worthless"])
    words = pa.array(["wrthles", "idiom", "worth"])
    assert [automaton.match(words)[0].tolist() for _ in range(2)] == [
        [1, 0, NO_TERM]
    ] * 2


def test_counts_misspellings_and_downweights_quoted_terms(spark):
    rows = collect_sorted(
        score_toxicity(numbered_documents(spark, CASES).coalesce(1), MODEL)
    )
    assert {
        row.text: (row.predicted, row.n_hits, row.n_misspelled, row.n_quoted)
        for row in rows
    } == CASES
    assert all(0 < row.score < 1 for row in rows)


def test_detects_trailing_term_when_texts_span_multiple_chunks(spark):
    text_expr = "repeat('calm seas ', 200000) || if(id = 4, 'idiot', '') AS text"
    docs = spark.range(0, 6, 1, 1).selectExpr("id AS doc_id", text_expr)
    assert [
        row.predicted
        for row in collect_sorted(score_toxicity(docs, MODEL).drop("text"))
    ] == [0, 0, 0, 0, 1, 0]


@pytest.fixture(scope="module")
def learned(spark):
    """Fit a model on a corpus with 50 copies of one toxic text and a common clean word one edit from an insult."""
    rng = random.Random(1)
    insults = ["grobnik", "zarfling", "plonk"]

    def build_text(seed: int, extra_words: list[str]) -> str:
        words = prose(seed, 80).split() + extra_words
        rng.shuffle(words)
        return " ".join(words)

    toxic = [build_text(seed, rng.choices(insults, k=2)) for seed in range(40)]
    toxic += [build_text(40, ["plonk", "bystander"])] * 50
    clean = [build_text(seed, ["plank"]) for seed in range(100, 400)]
    labels = spark.createDataFrame(
        list(enumerate([1] * len(toxic) + [0] * len(clean))), "doc_id bigint, toxic int"
    )
    return fit_toxicity(
        numbered_documents(spark, toxic + clean), labels, seed_terms=["Idiot"]
    )


def test_learns_lexicon_and_counts_duplicate_texts_once(learned):
    assert {term.word for term in learned.terms if term.weight > 0.9} == {
        "idiot",
        "grobnik",
        "zarfling",
        "plonk",
    }


def test_learned_terms_match_misspellings_but_not_ordinary_words(spark, learned):
    suffixes = [
        "grobnik plonk",
        "gr0bnik zarflng",
        "idiot plonnk",
        "plank plank plank",
        "bystander bystander",
    ]
    docs = numbered_documents(
        spark, [f"{prose(999, 80)} {suffix}" for suffix in suffixes]
    )
    assert [row.predicted for row in collect_sorted(score_toxicity(docs, learned))] == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_learns_stem_from_rare_variants_and_ignores_words_cooccurring_with_strong_terms(
    spark,
):
    toxic = [
        f"plonk {prose(seed, 3)} {'onlooker' if seed < 2 else ''}" for seed in range(20)
    ]
    toxic += [f"snarg{suffix}" for suffix in ("s", "ed", "ing", "face", "head", "ly")]
    texts = [
        f"{prose(seed, 40)} {phrase} {prose(~seed, 40)}"
        for seed, phrase in enumerate(toxic + [""] * 300, 50)
    ]
    labels = spark.range(len(texts)).selectExpr(
        "id AS doc_id", f"int(id < {len(toxic)}) AS toxic"
    )
    model = fit_toxicity(numbered_documents(spark, texts), labels)
    assert {term.word for term in model.terms} & {
        "plonk",
        "snarg*",
        "snar*",
        "onlooker",
    } == {"plonk", "snarg*"}
    docs = numbered_documents(
        spark,
        [
            f"{prose(999, 80)} {word} {word}"
            for word in ("snargbucket", "snare", "onlooker")
        ],
    )
    assert [row.predicted for row in collect_sorted(score_toxicity(docs, model))] == [
        1,
        0,
        0,
    ]
