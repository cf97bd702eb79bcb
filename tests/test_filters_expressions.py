import datetime as dt
import hashlib
import struct
from zoneinfo import ZoneInfo

import pytest
import xxhash

from tidemark.plans import expressions as E
from tidemark.plans import filters as Fl

from .oracle import assert_same, duck

CASES = [
    (Fl.open_at_cutoff_filter, Fl.OPEN_AT_CUTOFF_SQL),
    (Fl.company_exclusion_filter, Fl.COMPANY_EXCLUSION_SQL),
    (Fl.ledger_account_match, Fl.LEDGER_ACCOUNT_MATCH_SQL),
    (Fl.missing_invoices, Fl.MISSING_INVOICES_SQL),
    (Fl.optional_company_filter, Fl.OPTIONAL_COMPANY_SQL),
    (Fl.preview_rows, Fl.PREVIEW_ROWS_SQL),
    (Fl.unpaid_transactions_not_in, Fl.UNPAID_NOT_IN_SQL),
    (E.text_normalisation, E.TEXT_NORMALISATION_SQL),
    (E.amount_rounding, E.AMOUNT_ROUNDING_SQL),
    (E.date_shifts, E.DATE_SHIFTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, fn, sql, which):
    d = f"{data_root}/{which}"
    assert_same(fn(spark, d), duck(d), sql)


def murmur3_x86_32(data: bytes, seed: int) -> int:
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    for i in range(0, len(data) // 4 * 4, 4):
        k = struct.unpack_from("<I", data, i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hash_values_match_independent_implementations(spark, sf01):
    for r in E.hash_values(spark, sf01).collect():
        b = struct.pack("<q", r.recid)
        assert r.recid_xx64 == xxhash.xxh64_intdigest(b, seed=42) - (
            1 << 64 if xxhash.xxh64_intdigest(b, seed=42) >= 1 << 63 else 0)
        assert r.recid_m3 == murmur3_x86_32(b, 42)
    row = E.hash_values(spark, sf01).where("recid is not null").first()
    voucher = spark.read.parquet(f"{sf01}/vendtrans.parquet").where(f"recid = {row.recid}").first().voucher
    assert row.voucher_md5 == hashlib.md5(voucher.encode("utf-8")).hexdigest()


def test_local_time_labels(spark, sf01):
    utc, london = ZoneInfo("UTC"), ZoneInfo("Europe/London")
    log = {r.log_id: r.starttime for r in spark.read.parquet(f"{sf01}/run_log.parquet").collect()}
    rows = E.local_time_labels(spark, sf01).collect()
    assert len(rows) == len(log)
    for r in rows:
        want = log[r.log_id].replace(tzinfo=utc).astimezone(london).replace(tzinfo=None)
        assert r.london == want
        assert r.london_text == want.strftime("%Y-%m-%d %H:%M:%S")
        assert r.run_label == want.strftime("%Y%m%d%H%M%S")


def test_british_summer_time_edges(spark):
    # made-up run start times around the 2025 clock changes
    ts = [dt.datetime(2025, 3, 30, 0, 59, 59), dt.datetime(2025, 3, 30, 1, 0, 0),
          dt.datetime(2025, 10, 26, 0, 59, 59), dt.datetime(2025, 10, 26, 1, 0, 0)]
    from pyspark.sql import functions as F
    from tidemark.functions.timefn import to_london
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = [r[0] for r in df.select(to_london(F.col("t"))).collect()]
    assert got == [dt.datetime(2025, 3, 30, 0, 59, 59), dt.datetime(2025, 3, 30, 2, 0, 0),
                   dt.datetime(2025, 10, 26, 1, 59, 59), dt.datetime(2025, 10, 26, 1, 0, 0)]
