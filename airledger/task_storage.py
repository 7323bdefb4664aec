"""Direct filesystem access from Python tasks, so that files need not fit into a Spark row."""

import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to Arrow schemes for the filesystems that tasks can access directly.
STORAGE_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def is_task_accessible(uri: str) -> bool:
    return uri.partition(":")[0] in STORAGE_SCHEMES


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop URI to a filesystem and path, using the task's credentials."""
    scheme, _, path = uri.partition(":")
    return FileSystem.from_uri(f"{STORAGE_SCHEMES[scheme]}:{quote(path, safe='/:')}")
