"""Command line: ``spark-submit --py-files aulamart.zip aulamart/__main__.py [ingest|rebuild|full] --root ROOT ...``.

``ingest`` loads the landing area into RAW, ``rebuild`` rebuilds the mart from RAW, and
``full`` (the default) does both in one session. The session comes from
``spark-submit``; checkpoints go to ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from aulamart.plans.jobs import run
from aulamart.session import CHECKPOINT_CONF
from aulamart.sources.tables import Store


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aulamart", description=__doc__.splitlines()[0])
    parser.add_argument("mode", nargs="?", default="full", choices=["ingest", "rebuild", "full"])
    parser.add_argument("--root", required=True, help="folder holding the RAW and mart tables")
    parser.add_argument("--landing-folder", help="folder of CSV exports (.csv, .csv.gz)")
    parser.add_argument("--landing-lines", help="Parquet table of landing lines (archivo_id, linea, texto)")
    parser.add_argument("--raw-db", default="raw")
    parser.add_argument("--mart-db", default="mart")
    parser.add_argument("--checkpoint-dir", help="shared checkpoint folder, used only where spark.checkpoint.dir is unset")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("aulamart").getOrCreate()
    if args.checkpoint_dir and not (
        spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    ):
        spark.conf.set(CHECKPOINT_CONF, args.checkpoint_dir)
    store = Store(root=args.root, raw_db=args.raw_db, mart_db=args.mart_db)
    run(spark, store, args.mode, args.landing_folder, args.landing_lines).show(truncate=False)


if __name__ == "__main__":
    main()
