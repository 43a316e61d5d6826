"""Warehouse commit metadata, which records the Parquet folders that make up each table."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from leadledger.errors import ConcurrentWriteError
from leadledger.schemas import Table


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed.

    ``path`` is relative to the warehouse root, or a URI for external files. ``partitions`` lists
    the partitions to overwrite: None for a full overwrite, empty for an append.
    ``base_version`` is the table version the write is based on. ``holds`` lists the partitions
    that contain rows, if known, and ``built_with`` is a digest of the settings used to build
    derived rows. Compaction rewrites files without changing data; ``compacted_to`` is its target
    file size, or 0 for any other write.
    """

    table: Table
    path: str
    partitions: list[str] | None
    base_version: int
    holds: list[str] | None = None
    built_with: str | None = None
    compacted_to: int = 0


@dataclass(frozen=True)
class TableFolder:
    """A committed folder, with its partitions (if known) and those overwritten by later commits."""

    path: str
    partitions: list[str] | None
    replaced: list[str] = field(default_factory=list)
    compacted_to: int = 0

    def may_hold(self, requested_partitions: Collection[str]) -> bool:
        """Return whether the folder may contain current rows for any requested partition."""
        candidates = set(requested_partitions).difference(self.replaced)
        return bool(
            candidates.intersection(self.partitions) if self.partitions else candidates
        )


@dataclass(frozen=True)
class TableState:
    """A table's committed definition and data folders.

    ``version`` is the last commit that changed its data, and ``rewritten`` is the last full
    overwrite. ``changed`` maps each partition modified since then to its latest commit.
    """

    table: Table
    version: int = 0
    folders: list[TableFolder] = field(default_factory=list)
    rewritten: int = 0
    changed: Mapping[str, int] = field(default_factory=dict)
    built_with: str | None = None

    def after(self, write: StagedWrite, version: int) -> "TableState":
        """The state after a change. Unless the table is replaced whole, it keeps its columns."""
        name = write.table.name
        columns = write.table.columns
        if self.version != write.base_version:
            raise ConcurrentWriteError(f"{name} changed after it was read")
        folders = self._folders_after(write)
        built_with = write.built_with or self.built_with
        if write.compacted_to:
            return replace(self, folders=folders)
        if write.partitions is None:
            return TableState(write.table, version, folders, version, {}, built_with)

        if any(
            columns.get(column, dtype) != dtype
            for column, dtype in self.table.columns.items()
        ):
            raise ValueError(
                f"{name} must be replaced whole to change the type of a column"
            )
        if self.table.partition not in (None, write.table.partition):
            raise ValueError(
                f"{name} must be replaced whole to change its partitioning"
            )
        table = replace(write.table, columns={**self.table.columns, **columns})
        updated_versions = dict.fromkeys(
            [*write.partitions, *(write.holds or ())], version
        )
        partition_versions = {**self.changed, **updated_versions}
        return TableState(
            table, version, folders, self.rewritten, partition_versions, built_with
        )

    def _folders_after(self, write: StagedWrite) -> list[TableFolder]:
        new_folder = TableFolder(
            write.path, write.holds, compacted_to=write.compacted_to
        )
        added_folders = [] if write.holds == [] else [new_folder]
        retained_folders = []
        for folder in [] if write.partitions is None else self.folders:
            replaced = {*folder.replaced, *write.partitions}
            if folder.partitions:
                replaced &= set(folder.partitions)
            if not folder.partitions or replaced != set(folder.partitions):
                retained_folders.append(replace(folder, replaced=sorted(replaced)))
        return retained_folders + added_folders


@dataclass(frozen=True)
class Commit:
    """A snapshot of all table states and streaming progress. Commit 0 is the empty warehouse."""

    number: int = 0
    tables: Mapping[str, TableState] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)

    def state_of(self, table: Table) -> TableState:
        """Return the table's state, or an empty state if it has never been written."""
        return self.tables.get(table.name, TableState(table))

    def folders(self) -> list[TableFolder]:
        """Return the data folders of all tables."""
        return [folder for state in self.tables.values() for folder in state.folders]

    def followed_by(
        self, writes: Iterable[StagedWrite], progress: Mapping[str, Any]
    ) -> "Commit":
        """Build the next commit by applying the staged writes and merging streaming progress."""
        next_number = self.number + 1
        updated_tables = {
            x.table.name: self.state_of(x.table).after(x, next_number) for x in writes
        }
        return Commit(
            next_number,
            {**self.tables, **updated_tables},
            {**self.progress, **progress},
        )

    def to_json(self) -> dict[str, Any]:
        """Serialize the commit to the dict stored in its JSON file."""
        return asdict(self)

    @classmethod
    def from_json(cls, content: dict[str, Any]) -> "Commit":
        """Deserialize a commit from the output of ``to_json``."""

        def parse_state(fields: dict[str, Any]) -> TableState:
            table = Table(**fields["table"] | {"key": tuple(fields["table"]["key"])})
            folders = [TableFolder(**folder) for folder in fields["folders"]]
            # If the commit file has no change tracking, assume a full overwrite.
            state_fields = {"rewritten": fields["version"], **fields}
            return TableState(**state_fields | {"table": table, "folders": folders})

        tables = {
            name: parse_state(fields) for name, fields in content["tables"].items()
        }
        return cls(content["number"], tables, content["progress"])
