"""Test that full-layer copies are compressed and preserve all rows."""

import csv
import gzip
from pathlib import Path

from tablegate import shop
from tablegate.plans.drills.rehearsal import full_build_rehearsal
from tablegate.plans.layers.publish import export_layer_csv
from tests.support import list_data_files, count_parquet_rows


def read_gzipped_records(folder: Path) -> list[dict]:
    records = []
    for name in list_data_files(folder):
        with gzip.open(folder / name, "rt", encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_full_build_rehearsal_compresses_bronze_and_gold_layers(
    spark, awkward_shop, tmp_path
):
    folder = tmp_path / "rehearsal"
    for row in full_build_rehearsal(spark, awkward_shop, str(tmp_path)).collect():
        for layer in ("bronze", "gold"):
            name = f"{layer}_{row.dataset}"
            assert (
                len(read_gzipped_records(folder / "csv" / name))
                == count_parquet_rows(folder / name)
                == row[f"{layer}_rows"]
            )
            assert all(
                file.endswith(".zstd.parquet")
                for file in list_data_files(folder / name)
            )


def test_decompressed_export_matches_uncompressed_export(spark, awkward_shop, tmp_path):
    export_layer_csv(spark, awkward_shop, f"{tmp_path}/packed")
    export_layer_csv(spark, awkward_shop, f"{tmp_path}/plain", gzip=False)
    for dataset in shop.DATASETS:
        gzip_files = sorted(tmp_path.glob(f"packed/csv/bronze_{dataset}/part-*.csv.gz"))
        plain_files = sorted(tmp_path.glob(f"plain/csv/bronze_{dataset}/part-*.csv"))
        assert plain_files and [
            gzip.decompress(file.read_bytes()) for file in gzip_files
        ] == list(map(Path.read_bytes, plain_files))
