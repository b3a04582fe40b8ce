"""Access to shared storage from within Spark tasks."""

import re

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and a path within it."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
