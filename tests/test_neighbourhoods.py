"""Neighbourhood loads: JSON against reference SQL, CSV against Python's csv module."""

import csv
import io
import os

import pytest

from tamiz.plans import cases
from tamiz.plans import neighbourhoods_sql as S
from tamiz.sources.tables import load
from tests.oracle import compare


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_zone_classify(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare(cases.zone_classify(spark, folder), S.CASE_ZONE_CLASSIFY_SQL, folder)


def _csv_brute_force(rows):
    lines = {}
    for path, content in rows:
        for no, text in enumerate(content.splitlines(), start=1):
            if no == 1 or not text.strip():
                continue
            fields = next(csv.reader(io.StringIO(text)))
            ok = len(fields) == 3 and fields[0].lstrip("+-").isdigit()
            if ok:
                lines.setdefault(int(fields[0]), set()).add(
                    (int(fields[0]), fields[1] or None, fields[2] or None))
    return sorted(next(iter(v)) for v in lines.values() if len(v) == 1)
