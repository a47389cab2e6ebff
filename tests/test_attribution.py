import pytest

from domainsift.operators.explain import merge_subwords, top_attributions, word_attributions
from domainsift.plans import attribution
from tests.oracle import assert_matches

ORACLES = [
    (attribution.word_attributions, attribution.WORD_ATTRIBUTIONS_SQL),
    (attribution.explain_top_words, attribution.EXPLAIN_TOP_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_attribution_jobs_match_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_attribution_jobs_on_odd_tables(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def _tokens(spark, pairs, example=1):
    rows = [(example, i, t, s) for i, (t, s) in enumerate(pairs)]
    return spark.createDataFrame(rows, "example_id long, pos int, token string, score double")


def test_hand_case_merges_and_ranks(spark):
    toks = _tokens(spark, [("[CLS]", .9), ("sec", .5), ("##ure", .25), (".", .1), ("x", -2.0), ("login", -1.0),
                           ("-", .3), ("login", -.5)])
    top = top_attributions(word_attributions(merge_subwords(toks))).orderBy("rank").collect()
    assert [(r.word, r.score, r.supports) for r in top] == [("login", -1.5, "malicious"), ("secure", 0.75, "benign")]


def test_single_character_words_kept_when_alone(spark):
    toks = _tokens(spark, [("a", 1.0), ("b", -2.0)])
    assert sorted(r.word for r in word_attributions(merge_subwords(toks)).collect()) == ["a", "b"]


def test_leading_piece_starts_a_word(spark):
    toks = _tokens(spark, [("[CLS]", 0.0), ("##ab", 1.0), ("##cd", 1.0), ("ef", 0.5)])
    words = {r.word: r.first_pos for r in word_attributions(merge_subwords(toks)).collect()}
    assert words == {"abcd": 1, "ef": 3}
