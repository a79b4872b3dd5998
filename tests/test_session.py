"""The package reaches the executors once, whoever asks for it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from tripcast.session import ship_package


def test_models_that_train_together_ship_the_package_once():
    files = []
    session = SimpleNamespace(sparkContext=SimpleNamespace(listFiles=files, addPyFile=files.append))
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(ship_package, [session] * 6))
    assert len(files) == 1
