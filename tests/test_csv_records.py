"""Test multiline CSV parsing across file splits and Arrow batches. All files, valid or malformed, are synthetic."""

import csv
import gzip
import io
import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from ringfence.settings import DateRange
from ringfence.sources import csv_records
from ringfence.sources.deliveries import CATEGORY_FEED, read_dated_feed

DAY = "2023-04-09"
HEADER = "sessionid,event_time,cat_feat1\n"
FEED = replace(CATEGORY_FEED, multiline=True)


@pytest.fixture
def read(spark, tmp_path, configure):
    """Return a helper that writes files, reads them in splits of a few lines and counts occurrences of each row."""
    configure("spark.sql.files.maxPartitionBytes", "300")
    configure("spark.sql.files.openCostInBytes", "0")
    configure("spark.sql.files.maxPartitionNum", "8")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    input_dir = tmp_path / FEED.folder_name(DAY)
    input_dir.mkdir()

    def write_and_read_files(files, feed=FEED):
        for name, text in files.items():
            (input_dir / name).write_bytes(
                gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
            )
        df = read_dated_feed(
            spark, str(tmp_path), feed, DateRange.single(date.fromisoformat(DAY))
        )
        return Counter(map(tuple, df.select("sessionid", "cat_feat1").collect()))

    return write_and_read_files


def test_csv_round_trip_reads_each_record_exactly_once(read):
    rng = random.Random(0)
    fragments = [
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        '"',
        ",",
        "é😀",
        " ",
        f"\nghost,{DAY},row\n",
        '",\n"',
    ]
    values = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(600)]
    values[100:100] = [
        f"ghost,{DAY},row\n" * 100,
        "\n" * 1_000,
        *["plain"] * 100,
        "x" * 1_000 + "\n" + "y" * 1_000,
    ]
    rows = [(f"s{i % 500}", value) for i, value in enumerate(values)]

    def to_csv(line_terminator):
        csv.writer(buffer := io.StringIO(), lineterminator=line_terminator).writerows(
            [
                ("note\non two lines", "SessionId", "event_time", "cat_feat1"),
                *(("", s, DAY, v) for s, v in rows),
            ]
        )
        return buffer.getvalue()

    files = {
        "unix.csv": to_csv("\n")[:-1],
        "windows.csv": "\N{BYTE ORDER MARK}" + to_csv("\r\n"),
    }
    assert read(
        files | {"packed.csv.gz": to_csv("\n"), "empty.csv": "", "bare.csv": HEADER}
    ) == Counter(rows * 3)


def test_stray_quote_drops_only_records_up_to_next_quote(read):
    records = [f's{i},{DAY},"two\nlines"\n' for i in range(90)]
    records[30:30] = [f'inch,{DAY},5" nail\n', f'tail,{DAY},"a"b\n']
    records[62:62] = [f'open,{DAY},"never closed\n']
    actual = read({"part.csv": HEADER + "".join(records) + f'cut,{DAY},"short\n'})
    assert actual == Counter((f"s{i}", "two\nlines") for i in range(90) if i != 60)


def test_unclosed_quote_exceeding_max_record_size_fails_load(read, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 1_000)
    with pytest.raises(Exception, match="part.csv is never closed"):
        read({"part.csv": HEADER + '"' + f"s,{DAY},plain\n" * 200})


def test_multiline_parsing_is_disabled_by_default(read):
    assert read(
        {"part.csv": f'{HEADER}a,{DAY},"two\nlines"\nb,{DAY},one\n'}, CATEGORY_FEED
    ) == {("b", "one"): 1}
