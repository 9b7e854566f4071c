"""Save and load trained models to avoid retraining on every run."""

import io
import pickle

from pyspark.sql import DataFrame

from swipelake.folders import Folder
from swipelake.sinks.numbered import VERSION, NumberedFolders

_MODEL_FILENAME = "model.pickle"


class _ModelPickler(pickle.Pickler):
    """Pickler that collects a model's DataFrames in `tables` and serializes only their names."""

    def __init__(self, file: io.BytesIO):
        super().__init__(file)
        self.tables: dict[str, DataFrame] = {}

    def persistent_id(self, value: object) -> str | None:
        if not isinstance(value, DataFrame):
            return None
        name = f"table-{len(self.tables)}"
        self.tables[name] = value
        return name


class _ModelUnpickler(pickle.Unpickler):
    """Unpickler that loads a model and its Parquet-backed DataFrames from a version folder."""

    def __init__(self, version: Folder):
        super().__init__(
            io.BytesIO(
                version.spark.read.load((version / _MODEL_FILENAME).path, "binaryFile")
                .first()
                .content
            )
        )
        self._version = version

    def persistent_load(self, name: str) -> DataFrame:
        return self._version.spark.read.parquet((self._version / name).path)


def save_model(model: object, folder: Folder) -> None:
    """Save a model or scanner, including any DataFrames it holds, as a new version in `folder`."""
    buffer = io.BytesIO()
    pickler = _ModelPickler(buffer)
    pickler.dump(model)

    def write_version(path: str) -> None:
        version = Folder(folder.spark, path)
        version.add_file(_MODEL_FILENAME, buffer.getvalue())
        for name, df in pickler.tables.items():
            df.write.parquet((version / name).path)

    NumberedFolders(folder, VERSION).write_next(write_version)


def load_model(folder: Folder):
    """Load the latest model version in `folder`. Unpickling can run arbitrary code, so load only trusted models."""
    versions = NumberedFolders(folder, VERSION)
    if not versions.numbers():
        raise FileNotFoundError(f"{folder} holds no model")
    return _ModelUnpickler(versions[versions.numbers()[-1]]).load()
