from quarry.sources.schemas import COMPENSATION_AMOUNTS, DDL, schema
from quarry.sources.tables import read_table, write_table

__all__ = ["COMPENSATION_AMOUNTS", "DDL", "schema", "read_table", "write_table"]
