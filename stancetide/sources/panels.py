"""Small tables published at fixed paths, so external tools can read them without this library."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from stancetide.session import run_concurrently
from stancetide.sources.folders import Folder, OwnFolder

_SUPERSEDED_DIR = "_superseded"


class PanelStore:
    """Stores the current rows of each panel as plain Parquet in `<folder>/<name>`.

    New versions are staged first, then swapped in together with two renames each. Readers never
    see mixed versions within a folder, but must retry if they read during the swap. A replaced
    version is deleted if this instance wrote it, and otherwise kept under `_superseded`.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._published: dict[str, OwnFolder] = {}

    def replace(self, panels: Mapping[str, DataFrame]) -> None:
        """Publish new versions of the given panels. If any write fails, no panel is replaced."""
        staging_folders = {name: self.folder.draft() for name in panels}
        writes = (
            partial(panels[name].write.parquet, staging.path)
            for name, staging in staging_folders.items()
        )
        run_concurrently(self.folder.spark, writes)

        superseded_folder = (self.folder / _SUPERSEDED_DIR).create()
        versions_to_delete = []
        for name, staging in staging_folders.items():
            target = self.folder / name
            backup = superseded_folder.fresh(name)
            if name in self._published:
                versions_to_delete.append(self._published.pop(name).move_to(backup))
            elif target.exists():
                target.move_to(backup)
            self._published[name] = staging.move_to(target)
        for version in versions_to_delete:
            version.remove()

    def read(self, name: str) -> DataFrame:
        """Read a panel as plain Parquet. The DataFrame is valid until the panel is replaced."""
        return self.folder.spark.read.parquet((self.folder / name).path)
