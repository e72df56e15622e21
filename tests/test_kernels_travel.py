"""Task code must run on executors where this package is not installed."""

import pkgutil
import subprocess
import sys
from importlib import import_module

import pyarrow as pa
from pyspark import cloudpickle

from cytoscore import kernels
from cytoscore.kernels.arrays import first_row_per_id

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = (
    "import pickle, sys; sys.modules['cytoscore'] = None; pickle.load(sys.stdin.buffer)"
)


def test_kernels_unpickle_without_package_installed(tmp_path):
    modules = pkgutil.iter_modules(kernels.__path__, f"{kernels.__name__}.")
    pickled = cloudpickle.dumps([import_module(module.name) for module in modules])
    command = [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT]
    subprocess.run(command, input=pickled, cwd=tmp_path, check=True, timeout=60)


def test_first_row_per_id_deduplicates_batch():
    batch = pa.record_batch(
        {"id": [7] * 1000 + [3, 7], "note": ["hot"] * 1000 + [None, "hot"]}
    )
    (deduplicated,) = first_row_per_id(iter([batch]))
    assert deduplicated.to_pydict() == {"id": [3, 7], "note": [None, "hot"]}
