from __future__ import annotations

from gridlake.llm.tables import stored, materialize_step
from gridlake.sources import files
from gridlake.workspace import shared_folder


def test_materialize_step_deletes_only_intermediate_tables(spark):
    def double_ids(df, n_iterations):
        for _ in range(n_iterations):
            df = stored(df.selectExpr("2 * id AS id"))
        return df

    def list_table_dirs() -> set[str]:
        return set(files.list_names(spark, f"{shared_folder(spark)}/gridlake"))

    input_df = stored(spark.range(3, numPartitions=1))
    dirs_before = list_table_dirs()
    result_df = materialize_step(double_ids, input_df, 2)
    assert dirs_before < list_table_dirs() and len(list_table_dirs() - dirs_before) == 1
    assert sorted(row.id for row in result_df.collect()) == [0, 4, 8]
