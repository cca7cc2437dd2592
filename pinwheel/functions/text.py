"""String and array functions on post fields and archive keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the storage prefix that save_location values start with ("stored-at-path:" in this data).
LOCATION_PREFIX_LENGTH = 15
# Folder of the raw archive inside its bucket.
ARCHIVE_FOLDER = "pins"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_location_prefix(location: Column | str, prefix_length: int = LOCATION_PREFIX_LENGTH) -> Column:
    """Drop the first ``prefix_length`` characters, whatever they are; shorter text gives '' and NULL stays NULL.

    Characters are counted as Unicode code points, not bytes. The prefix is not checked, so cleaning twice cuts
    twice: apply this to raw values only.
    """
    return F.substring(_col(location), prefix_length + 1, 2147483647)


def plain_label(text: Column | str) -> Column:
    """A category or tag as it is compared: in lower case and without surrounding white space."""
    return F.lower(F.btrim(_col(text), F.lit(" \t\r\n")))


def split_tags(tag_list: Column | str) -> Column:
    """Split comma-separated tags into an array, keeping pieces untrimmed and empty pieces ('' gives [''])."""
    return F.split(_col(tag_list), ",", -1)


def tag_set(tag_list: Column | str) -> Column:
    """The different tags of a list as ``plain_label`` gives them, without empty ones; NULL for NULL."""
    return F.filter(F.array_distinct(F.transform(split_tags(tag_list), plain_label)), lambda tag: tag != "")


def count_tags(tag_list: Column | str) -> Column:
    """Number of comma pieces in the tag text, -1 when the text is NULL."""
    c = _col(tag_list)
    return F.when(c.isNull(), F.lit(-1)).otherwise(F.size(F.split(c, ",", -1)))


def object_key(unique_id: Column | str, folder: str = ARCHIVE_FOLDER) -> Column:
    """Archive key ``<folder>/<unique_id>.json``; NULL for an id that is NULL, empty or contains '/'.

    Such ids cannot name exactly one object in the folder, so callers send them to a rejects output.
    """
    c = _col(unique_id)
    usable = c.isNotNull() & (F.length(c) > 0) & ~F.contains(c, F.lit("/"))
    return F.when(usable, F.concat(F.lit(folder + "/"), c, F.lit(".json")))


def object_file_name(key: Column | str) -> Column:
    """Second '/'-separated segment of an object key ('pins/a.json' -> 'a.json'); NULL when there is none."""
    return F.get(F.split(_col(key), "/", -1), 1)


def id_from_object_key(key: Column | str, folder: str = ARCHIVE_FOLDER) -> Column:
    """The post id an archive key names when it is exactly ``<folder>/<id>.json`` with no '/' in the id."""
    c = _col(key)
    pattern = "^" + folder + r"/([^/]*)\.json\z"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))
