import pytest

from tidemark.plans import feed as P

from .oracle import assert_same, duck

CASES = [
    (P.duplicate_keys, P.DUPLICATE_KEYS_SQL),
    (P.hash_collisions, P.HASH_COLLISIONS_SQL),
    (P.row_fingerprints, P.ROW_FINGERPRINTS_SQL),
    (P.distinct_entity_count, P.DISTINCT_ENTITY_COUNT_SQL),
    (P.feed_profile_by_company, P.FEED_PROFILE_SQL),
    (P.distinct_feed_rows, P.DISTINCT_FEED_ROWS_SQL),
    (P.credit_limit_bands, P.CREDIT_LIMIT_BANDS_SQL),
    (P.date_parts, P.DATE_PARTS_SQL),
    (P.portable_surrogate_keys, P.PORTABLE_KEYS_SQL),
    (P.landing_batch_counts, P.LANDING_BATCH_COUNTS_SQL),
]


# Jobs that pick the latest row per id may pick any of equal candidates, and the
# odd tables hold such ties, so only tie-free jobs are compared there.
TIE_DEPENDENT = {P.credit_limit_bands}


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, fn, sql, which):
    if which == "odd" and fn in TIE_DEPENDENT:
        pytest.skip("result depends on which tied row is picked")
    d = f"{data_root}/{which}"
    assert_same(fn(spark, d), duck(d), sql)


def test_approx_key_profile_error(spark, sf01):
    got = {(r["company"], r["day"]): r for r in P.approx_key_profile(spark, sf01).collect()}
    exact = duck(sf01).sql("""
        SELECT upper(trim(dataareaid)) c, sinkmodifiedon::DATE d, count(*) n, count(DISTINCT id) k
        FROM custtable_feed GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    within = 0
    for c, d, n, k in exact:
        r = got[(c, d)]
        assert r["rows"] == n
        err = abs(r["approx_keys"] - k) / max(k, 1)
        assert err <= 0.10
        within += err <= 0.05
    assert within >= 0.95 * len(exact)
