"""A change stream for tests, fed file by file. All records are made up for the tests."""

from __future__ import annotations

import random
from dataclasses import replace

from mirrorline.operators.apply import current_state
from mirrorline.operators.envelope import decode_changes
from mirrorline.sources import read_change_stream
from mirrorline.spec import CUSTOMERS
from mirrorline.streaming.pipeline import CATCH_UP_TRIGGER, read_table, run_pipeline
from tests.records import envelope, image, record_rows, records_df

DAY = 86_400_000_000


class Stream:
    """Change records that arrive file by file, and the table that they feed."""

    def __init__(self, spark, folder, name, keys=("id",), **options):
        self.spark, self.incoming, self.records = spark, f"{folder}/incoming", []
        self.spec = replace(CUSTOMERS, name=f"{name}.customers", location=f"{folder}/customers", keys=keys, **options)

    def arrive(self, rows):
        records_df(self.spark, rows).coalesce(1).write.parquet(f"{self.incoming}/{len(self.records)}")
        self.records.append(rows)
        run_pipeline(self.spark, read_change_stream(self.spark, paths=[f"{self.incoming}/*"]), self.spec, CATCH_UP_TRIGGER)

    def table(self):
        return sorted(map(tuple, read_table(self.spark, self.spec).collect()))

    def expected(self):
        changes = decode_changes(records_df(self.spark, [r for rows in self.records for r in rows]))
        return sorted(map(tuple, current_state(changes, self.spec.keys, self.spec.columns).collect()))


def history(seed, number=60):
    """Creates, updates and deletes of six customers over a few days, in offset order."""
    draw, values = random.Random(seed), []
    for i in range(number):
        img = image(draw.randrange(6), f"Name{i}", micros=1_790_000_000_000_000 + draw.randrange(3) * DAY, address=f"street {i}")
        op = draw.choice("cuud")
        values.append(envelope(op, before=img if op == "d" else None, after=None if op == "d" else img, ts_ms=1000 * i))
    return record_rows(values)
