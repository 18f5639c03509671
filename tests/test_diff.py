"""Tests for diffing two warehouses with nearly identical facts."""

from crashmart.model.star import StarSchema
from crashmart.model.tables import FACT
from crashmart.runtime.scratch import ScratchDir
from crashmart.warehouse.diff import CONTENT_COLUMNS, compare_stars
from tests.support.compare import rows, sorted_rows


def test_materialises_only_differing_rows_and_preserves_their_values(
    spark, tmp_path, monkeypatch
):
    def make_star(first_value):
        def make_table(table):
            values = dict.fromkeys(table.columns, "1")
            if table is FACT:
                values |= {
                    "sk_conductor": "2",
                    "condherido": f"if(id = 0, {first_value}, id)",
                }
            ids_df = spark.range(500 if table is FACT else 1)
            projected_df = ids_df.selectExpr(
                *(f"{value} AS {name}" for name, value in values.items())
            )
            return projected_df.selectExpr(*table.casts)

        return StarSchema(make_table)

    row_counts, original_keep = [], ScratchDir.keep

    def spy_keep(scratch, df):
        materialised_df = original_keep(scratch, df)
        row_counts.append(materialised_df.count())
        return materialised_df

    monkeypatch.setattr(ScratchDir, "keep", spy_keep)
    summary_df = compare_stars(make_star(-32_768), make_star(32_767), str(tmp_path))
    assert rows(summary_df) == [(1, 1, 499, 1, 1, 1, 1)]
    assert sum(row_counts) == 3

    diff_df = spark.read.parquet(str(tmp_path / "differences"))
    assert diff_df.columns == [*CONTENT_COLUMNS, "antes", "despues"]
    actual = sorted_rows(diff_df, "condherido", "es_fatal", "edad", "aliento", "antes")
    assert actual == [(-32_768, True, None, None, 1), (32_767, True, None, None, 0)]
