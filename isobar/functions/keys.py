"""Station keys and landed-file naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def station_key(usaf: str | Column, wban: str | Column) -> Column:
    """11-character station key: USAF followed by WBAN padded with zeros to five.

    Values stay text, so leading zeros survive.  A WBAN already five or more
    characters long is kept whole (``lpad`` alone would cut it).
    """
    w = _col(wban)
    padded = F.when(F.length(w) >= 5, w).otherwise(F.lpad(w, 5, "0"))
    return F.concat(_col(usaf), padded)


def station_from_file_name(file_name: str | Column) -> Column:
    """Station id of a landed file: the name up to its first dot."""
    return F.substring_index(_col(file_name), ".", 1)


def file_extension_part(file_name: str | Column) -> Column:
    """Second dot-separated part of a file name (``'csv'`` for ``x.csv.gz``); NULL without a dot."""
    return F.get(F.split(_col(file_name), r"\."), 1)


def is_station_csv(folder: str | Column, file_name: str | Column) -> Column:
    """A landed station file: a four-character year folder and a name whose second part is ``csv``."""
    return (F.length(_col(folder)) == 4) & (F.coalesce(file_extension_part(file_name), F.lit("")) == "csv")


def year_folder_of_path(file_path: str | Column) -> Column:
    """The year folder of ``yearly_files_csv/<year>/<file>``: the path's second-to-last part."""
    parts = F.split(_col(file_path), "/")
    return F.element_at(parts, -2)


def file_name_of_path(file_path: str | Column) -> Column:
    return F.element_at(F.split(_col(file_path), "/"), -1)
