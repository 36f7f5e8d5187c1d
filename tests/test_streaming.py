"""Streams stopped, restarted and replayed give the batch result exactly once."""

import datetime as dt
import glob
import os
from lendwise.operators.validation import drop_header_rows, tag_parse_outcome, valid_rows
from lendwise.spec import RAW_COLUMNS
from lendwise.streaming import extract_streams as X

BASE = {
    "ListingKey": "K0", "LoanStatus": "Current", "IsBorrowerHomeowner": "False", "EmploymentStatus": "Employed",
    "EmploymentStatusDuration": "44", "LoanOriginalAmount": "10000", "AmountDelinquent": ".000000",
    "DelinquenciesLast7Years": "0", "CreditScoreRangeLower": "680", "StatedMonthlyIncome": "6125.000000",
    "DebtToIncomeRatio": ".180000",
}


def extract_file(spark, path, file_name, n, bad_every=3):
    rows = []
    for i in range(n):
        r = {c: BASE.get(c) for c in RAW_COLUMNS}
        r.update(ListingKey=f"K{i}", source_file=file_name)
        if i % bad_every == 0:
            r["LoanOriginalAmount"] = "N/A"
        rows.append(tuple(r[c] for c in RAW_COLUMNS))
    header = tuple(c if c != "source_file" else file_name for c in RAW_COLUMNS)
    rows.append(header)
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    df.coalesce(1).write.mode("append").parquet(path)
    return df


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_stream_restart_and_reoffered_file(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "out", "ckpt"))
    a = extract_file(spark, src, "listings_2024-01_p000.csv", 10)
    X.start_ingest(spark, src, out, ckpt).awaitTermination()
    b = extract_file(spark, src, "listings_2024-02_p000.csv", 7)
    # The first file is offered again under another name.
    a.coalesce(1).write.mode("append").parquet(src)
    X.start_ingest(spark, src, out, ckpt).awaitTermination()
    features, quarantine = X.read_ingested(spark, out)
    expected = tag_parse_outcome(drop_header_rows(a.unionByName(b)))
    assert sorted_rows(features) == sorted_rows(valid_rows(expected))
    assert quarantine.count() == expected.filter("reject_reason IS NOT NULL").count()


def test_extract_in_two_parts_loses_no_rows(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "out", "ckpt"))
    parts = [extract_file(spark, src, "listings_2024-01_p000.csv", n) for n in (10, 4)]
    X.start_ingest(spark, src, out, ckpt).awaitTermination()
    expected = tag_parse_outcome(drop_header_rows(parts[0].unionByName(parts[1])))
    assert sorted_rows(X.read_ingested(spark, out)[0]) == sorted_rows(valid_rows(expected))


def test_ingest_batch_replay_is_idempotent(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "out", "ckpt"))
    a = extract_file(spark, src, "listings_2024-01_p000.csv", 12)
    extract_file(spark, src, "listings_2024-02_p000.csv", 5)
    X.start_ingest(spark, src, out, ckpt).awaitTermination()
    before = sorted_rows(X.read_ingested(spark, out)[0])
    # Forget that the last batch committed, as after a crash before the commit.
    commits = sorted(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    X.start_ingest(spark, src, out, ckpt).awaitTermination()
    assert sorted_rows(X.read_ingested(spark, out)[0]) == before
    assert len(before) == valid_rows(tag_parse_outcome(drop_header_rows(a))).count() + 3


def events_frame(spark, rows):
    return spark.createDataFrame(
        rows, "event_id bigint, ListingKey string, event_time timestamp_ntz, ingest_time timestamp_ntz, "
              "LoanStatus string, days_past_due int")
