"""CSV import of a small export made up here, with odd fields."""

import datetime as dt
import uuid

import pytest

from cartwheel.sources.imports import import_csv, read_csv

SCHEMA = "name string, day date, amount double"
EXPORT = """name,day,amount
 plain text ,2024-02-29,0.1
"a ""quoted"", name\r
on two lines \\",NA,NA
NA,1969-12-31,-1e-300
"NA",2024-01-01,12345678901234.5
"",2024-01-01,3
,2024-01-01,3
ç漢🙂,2024-01-01,3
ç漢🙂,2024-01-01,3
"""


@pytest.fixture
def export(tmp_path):
    (tmp_path / "part-0.csv").write_bytes(EXPORT.encode())
    return str(tmp_path)


def test_fields_keep_their_values(spark, export):
    day = dt.date(2024, 1, 1)
    table = f"t{uuid.uuid4().hex}"
    rows = import_csv(spark, export, SCHEMA, "import_test", table).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (" plain text ", dt.date(2024, 2, 29), 0.1), ('a "quoted", name\r\non two lines \\', None, None),
        (None, dt.date(1969, 12, 31), -1e-300), (None, day, 12345678901234.5), ("", day, 3.0), (None, day, 3.0),
        ("ç漢🙂", day, 3.0), ("ç漢🙂", day, 3.0),
    ], key=str)
    with pytest.raises(Exception, match="TABLE_OR_VIEW_ALREADY_EXISTS"):
        import_csv(spark, export, SCHEMA, "import_test", table)


def test_wrong_header_or_value_stops_the_read(spark, export, tmp_path):
    with pytest.raises(Exception):
        read_csv(spark, export, "name string, date date, amount double").collect()
    (tmp_path / "part-1.csv").write_text("name,day,amount\nx,2024-01-01,much\n")
    with pytest.raises(Exception):
        read_csv(spark, export, SCHEMA).collect()
