"""Distribute this package to the executors, so it only needs to be installed where jobs are submitted."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from tapeline.workspace import shared_folder

# Array operations allocate and free megabytes at every step. Unless overridden by ``spark.executorEnv``, a worker
# retains up to 256 MB of freed memory, since page faults can cost more than the computation on a virtual machine.
_WORKER_ENVIRONMENT = {
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(256 << 20),
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    # Each task has one core, so library thread pools are unnecessary.
    "TOKENIZERS_PARALLELISM": "false",
}

_SHIP_LOCK = Lock()
_SHIPPED_CONTEXTS: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. Repeated calls for the same SparkContext are no-ops."""
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        folder = shared_folder(spark)
        zip_name = f"tapeline-{uuid.uuid4().hex}.zip"
        folder.write_bytes(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / zip_name).uri)
        for env_var, value in _WORKER_ENVIRONMENT.items():
            spark.sparkContext.environment.setdefault(env_var, value)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
