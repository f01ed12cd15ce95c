"""Streams into stores: after a failure inside a batch and a restart, the content equals the batch job's."""

import functools
import hashlib
import json
import os
import time

import pyarrow.parquet as pq
import pytest
from kestrel.sinks import stores


class FolderStore:
    """A store made up for the test: one file per key, which a later write replaces."""

    def __init__(self, folder):
        self.folder = folder

    def put(self, key, value):
        path = os.path.join(self.folder, hashlib.sha256(key.encode()).hexdigest())
        with open(f"{path}.{os.getpid()}", "w", encoding="utf-8") as f:
            json.dump([key, value], f)
        os.replace(f.name, path)

    def hset_many(self, name, mapping):
        for field, value in mapping.items():
            self.put(f"{name}/{field}", value)

    def bulk_index(self, index, doc_type, docs):
        for doc_id, body in docs:
            self.put(f"{index}/{doc_type}/{doc_id}", body)

    def close(self):
        pass

    def content(self):
        return dict(json.load(open(entry.path, encoding="utf-8")) for entry in os.scandir(self.folder))


@pytest.fixture
def landing(sf001, scratch_dir):
    """The sensor lines as three files in arrival order."""
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    lines = pq.read_table(f"{sf001}/sensor_lines.parquet").sort_by("line_id")
    size = -(-lines.num_rows // 3)
    for part in range(3):
        path = os.path.join(folder, f"{part}.parquet")
        pq.write_table(lines.slice(part * size, size), path)
        os.utime(path, (time.time() - 100 + part,) * 2)
    return folder


@pytest.fixture
def store(scratch_dir):
    folder = os.path.join(scratch_dir, "store")
    os.makedirs(folder)
    return folder


def test_staging_tables_of_two_runs_differ():
    assert stores.staging_name("sensor_temp") != stores.staging_name("sensor_temp")
