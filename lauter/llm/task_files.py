"""Atomic binary file writes and byte-range reads for tasks, on any PyArrow file system."""

from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3"}


class AtomicFileWriter:
    """Writes a content-addressed file that becomes visible only once it is complete.

    A retried task either recreates the same file or writes one with a different name, so it never
    changes bytes referenced by the results of an earlier attempt.
    """

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve(folder)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid4().hex}"
        self._stream = self._system.open_output_stream(self._draft, compression=None)
        self._digest = xxhash.xxh3_128()
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Append ``data`` and return its offset and length."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def publish(self, suffix: str) -> str:
        """Close the file, rename it to its content hash plus ``suffix`` and return that name."""
        self._stream.close()
        filename = self._digest.hexdigest() + suffix
        self._system.move(self._draft, f"{self._folder}/{filename}")
        return filename


class RangeReader:
    """Reads byte ranges from files in one directory, keeping the most recently used file open."""

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve(folder)
        self._open: dict[str, pa.NativeFile] = {}

    def read(self, filename: str, offset: int, length: int) -> bytes:
        """Read ``length`` bytes at ``offset``, raising ``EOFError`` if the file is too short."""
        if filename not in self._open:
            self.close()
            self._open[filename] = self._system.open_input_file(
                f"{self._folder}/{filename}"
            )
        data = self._open[filename].read_at(length, offset)
        if len(data) != length:
            raise EOFError(f"{filename} ends before byte {offset + length}")
        return data

    def close(self) -> None:
        """Close the open file, if any."""
        while self._open:
            self._open.popitem()[1].close()


def _resolve(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop path to a PyArrow file system and path."""
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
