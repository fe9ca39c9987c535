"""File operations not covered by Spark's readers and writers, for any Hadoop file system."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_catalog_name(name: str, allowed: str = "") -> str:
    """Hex-escape table name characters outside a-z, 0-9, `_` and `allowed`, e.g. `-` to `x2d_`."""
    unsafe_pattern = rf"[^a-z0-9_{re.escape(allowed)}]"
    return re.sub(unsafe_pattern, lambda match: f"x{ord(match[0]):x}_", name) or "x_"


def safe_name(name: str, allowed: str = "") -> str:
    """Escape a file or directory name, including a leading `_`, which Spark treats as hidden."""
    return re.sub("^_", "x5f_", escape_catalog_name(name, allowed))


class Files:
    """File system wrapper that resolves paths using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        package = spark._jvm.org.apache.hadoop.fs
        self._package = package
        self._path = package.Path
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def has_content(self, directory: str) -> bool:
        fs, hadoop_path = self._resolve(directory)
        return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with `prefix`, or [] if the directory is missing."""
        fs, pattern = self._resolve(f"{directory}/{prefix}*")
        return sorted(
            status.getPath().getName() for status in fs.globStatus(pattern) or []
        )

    def nested_names(
        self, directory: str, subdir_prefix: str, name_prefix: str
    ) -> list[tuple[str, str]]:
        """Return sorted (subdirectory, name) pairs matching the given prefixes."""
        fs, pattern = self._resolve(f"{directory}/{subdir_prefix}*/{name_prefix}*")
        paths = (status.getPath() for status in fs.globStatus(pattern) or [])
        return sorted(tuple(path.toString().split("/")[-2:]) for path in paths)

    def write(self, path: str, text: str = "") -> None:
        """Create or overwrite a small file, creating parent directories as needed."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def copy(self, source: str, target: str) -> None:
        """Copy the file `source` to `target`, overwriting any existing file.

        Writes to a temporary file and then renames it, so readers never see a partial copy.
        """
        fs, target_path = self._resolve(target)
        temp_path = self._path(target_path.getParent(), f".{uuid.uuid4().hex}.partial")
        copy = self._package.FileUtil.copy
        copy(*self._resolve(source), fs, temp_path, False, self._configuration)
        # A local rename overwrites an existing file; most other file systems need OVERWRITE.
        if not fs.rename(temp_path, target_path):
            rename_enum = self._package.Options.Rename
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._package.FileContext.getFileContext(
                fs.getUri(), self._configuration
            )
            context.rename(temp_path, target_path, options)
