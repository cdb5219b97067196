"""Laws of the file load: container, column order and split loads do not change the rows."""

import os
import random
import zipfile

from drivefleet.plans.load import load_file_tree
from drivefleet.plans.session import unique_name
from drivefleet.plans.store import SnapshotStore
from drivefleet.sources.file_tree import list_file_tree

COLUMNS = ["date", "serial_number", "model", "capacity_bytes", "failure", "smart_5_raw", "smart_194_raw"]


def made_up_days(seed=5, days=4, drives=6):
    """Made-up daily files for the test, with repeated keys and a blank required cell."""
    rng = random.Random(seed)
    out = {}
    for d in range(days):
        lines = []
        for i in range(drives):
            row = [f"2024-03-{d + 1:02d}", f"S{i}", "M" if i % 2 else "N", str(4000 + rng.randrange(2)),
                   str(int(rng.random() < 0.2)), str(rng.randrange(5)), f" {rng.randrange(20, 50)} "]
            if rng.random() < 0.1:
                row[3] = ""
            lines.append(row)
        lines.append(list(lines[0][:4]) + ["1", "9", "9"])
        out[f"2024-03-{d + 1:02d}.csv"] = lines
    return out


def write_csv(path, lines, order):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(",".join(COLUMNS[i] for i in order) + "\r\n")
        for line in lines:
            fh.write(",".join(line[i] for i in order) + "\r\n")


def load(spark, scratch, roots, name):
    store = SnapshotStore(spark, unique_name(name), os.path.join(scratch, name)).create()
    for group in roots:
        load_file_tree(list_file_tree(spark, group), store, group)
    return sorted(map(tuple, store.read().select(*COLUMNS, "month").collect()))


def test_zip_equals_loose_files_and_column_order_does_not_matter(spark, scratch):
    days = made_up_days()
    loose = os.path.join(scratch, "loose")
    for name, lines in days.items():
        write_csv(os.path.join(loose, name), lines, range(len(COLUMNS)))
    shuffled = os.path.join(scratch, "shuffled")
    order = [6, 2, 0, 5, 1, 4, 3]
    for name, lines in days.items():
        write_csv(os.path.join(shuffled, name), lines, order)
    zipped = os.path.join(scratch, "zipped")
    os.makedirs(zipped)
    with zipfile.ZipFile(os.path.join(zipped, "march.zip"), "w") as zf:
        for name in sorted(days):
            zf.write(os.path.join(loose, name), f"march/{name}")
    a = load(spark, scratch, [[loose]], "loose")
    assert a
    assert load(spark, scratch, [[shuffled]], "shuffled") == a
    assert load(spark, scratch, [[zipped]], "zipped") == a


def test_loading_a_then_b_equals_loading_both(spark, scratch):
    days = made_up_days(seed=9)
    first = os.path.join(scratch, "first")
    second = os.path.join(scratch, "second")
    names = sorted(days)
    for name in names[:2]:
        write_csv(os.path.join(first, name), days[name], range(len(COLUMNS)))
    for name in names[1:]:
        write_csv(os.path.join(second, name), days[name][::-1], range(len(COLUMNS)))
    both = load(spark, scratch, [[first, second]], "both")
    split = load(spark, scratch, [[first], [second]], "split")
    assert both == split
