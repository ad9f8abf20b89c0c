"""The three run modes over a folder of CSV exports and over landing lines."""

from __future__ import annotations

import os

from aulamart.plans.jobs import run
from aulamart.session import run_token
from aulamart.sources.tables import Store
from tests import edge


def _store(scratch):
    token = run_token()
    return Store(root=os.path.join(scratch, "store"), raw_db=f"raw_{token}", mart_db=f"mart_{token}")


def test_full_run_from_a_csv_folder(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write(edge.EDGE_CSV)
    counts = dict(run(spark, _store(scratch), "full", landing_folder=folder).collect())
    assert counts == {
        "raw": 10,
        "dim_tiempo": 3,
        "dim_geografica": 6,
        "dim_contexto": 7,
        "dim_estudiante": 8,
        "fact_actividad": 12,
    }


def test_ingest_then_rebuild_from_landing_lines(spark, scratch):
    lines = os.path.join(scratch, "lines")
    edge.landing_lines(spark).write.parquet(lines)
    store = _store(scratch)
    assert dict(run(spark, store, "ingest", landing_lines=lines).collect()) == {"raw": 10}
    assert dict(run(spark, store, "rebuild").collect())["fact_actividad"] == 12


def test_command_line_keeps_the_session_checkpoint_folder(spark, scratch, capsys):
    from aulamart.__main__ import main
    from aulamart.session import CHECKPOINT_CONF

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write(edge.EDGE_CSV)
    before = spark.conf.get(CHECKPOINT_CONF)
    store = _store(scratch)
    main([
        "full", "--root", store.root, "--landing-folder", folder,
        "--raw-db", store.raw_db, "--mart-db", store.mart_db,
        "--checkpoint-dir", os.path.join(scratch, "elsewhere"),
    ])
    assert spark.conf.get(CHECKPOINT_CONF) == before
    printed = capsys.readouterr().out
    assert "fact_actividad" in printed and "|12" in printed
