import datetime as dt

import duckdb
from tidemark.spec import LoadSpec


def test_order_column_follows_its_new_name():
    mapping = {"isactive": 1, "target_column_dtype": "int", "is_primary": 0, "is_scd1": 1,
               "is_scd2": 0, "is_nullable": 1}
    spec = LoadSpec.from_rows(
        {"task_id": 1, "partition_orderby_column": "ChangedOn"},
        [mapping | {"mapping_id": 1, "source_column_name": "changedon",
                    "target_column_name": "changed_at"}])
    assert spec.order_by == ("changed_at",)
