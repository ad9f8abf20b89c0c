"""The same line rules for landing lines, folders and streams, on made-up files with odd lines."""

from __future__ import annotations

import os

import pytest

from aulamart.activity import RAW_COLUMNS
from aulamart.sources.landing import parse_landing_lines, read_landing_folder
from aulamart.streaming import landing_stream


def record(first: str, last: str = "1") -> str:
    return ",".join([first, *["1"] * 16, last])


def by_lines(spark, folder, lines):
    rows = [(1, k + 1, line) for k, line in enumerate(lines)]
    return parse_landing_lines(spark.createDataFrame(rows, "archivo_id long, linea long, texto string"))


def by_folder(spark, folder, lines):
    return read_landing_folder(spark, folder)


def by_stream(spark, folder, lines):
    raw, checkpoint = f"{folder}-raw", f"{folder}-checkpoint"
    landing_stream.start_ingest(spark, folder, raw, checkpoint, available_now=True).awaitTermination()
    return landing_stream.read_raw(spark, raw)


@pytest.mark.parametrize("read", [by_lines, by_folder, by_stream])
def test_all_readers_follow_the_same_rules(spark, scratch, read):
    def load(name, lines):
        folder = os.path.join(scratch, name)
        os.makedirs(f"{folder}/archivo_id=1")
        with open(f"{folder}/archivo_id=1/export.csv", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + "\n")
        return read(spark, folder, lines).select(*RAW_COLUMNS).collect()

    blank_first = load("blank", ["", record("a"), "", record("b") + "\r"])
    assert sorted(r["id_persona"] for r in blank_first) == ["a", "b"]
    assert [r["id_persona"] for r in load("quote", ["x", record('5" alto', '"a ""b"""')])] == ['5" alto']
    assert [r["biblioteca_prestamos"] for r in load("quote2", ["x", record('5" alto', '"a ""b"""')])] == ['a "b"']
    for name, line in (("spaces", "   "), ("open", record("a", '"b')), ("both", record('5" alto', '"b'))):
        with pytest.raises(Exception):
            load(name, ["x", record("a"), line])
