"""A small edge-case dataset with hot keys, duplicates, nulls, extreme ids, ties and malformed lines.

All names, texts and log lines here, including the corrupted ones, are synthetic test data.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from reelrank import tables
from tests.support import make_arrow_table

HOT_MOVIE, HOT_USER = 7, 42
MIDS = [HOT_MOVIE, -3, 0, 2**40, 2**63 - 1, -(2**63), *range(10, 54)]
UIDS = [HOT_USER, -5, 0, 2**35, *range(100, 126)]
UNCATALOGED_MIDS = [900, 901]

LABELS = [
    "Action",
    "Adventure",
    "Comedy",
    "Drama",
    "Music",
    "Science",
    "Tv",
    "War",
    "Western",
]
GENRES = [
    "Action",
    "Adventure",
    "comedy",
    "DRAMA",
    "Musical",
    "Science fiction",
    "Tv movie",
    "Postwar",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "|",
    "Action||Drama",
    " Comedy",
    "Drama|Drama|",
    "Action\tWar",
    "科幻",
]
WORDS = "the a of night river stone ghost train summer king queen storm garden 1984 Été ночь 夜 café r2d2".split()
DATES = [
    "March 4, 2011",
    "april 1, 2015",
    "NOVEMBER 03, 1990",
    "February 29, 2020",
    "February 30, 2020",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2020",
    "2020-06-15",
    " May 5, 2001",
    "Mar 4, 2011",
    "May 5, 2001\n",
]
TAGS = [
    "funny",
    "Funny",
    " funny ",
    "dark night",
    "a|b",
    'say "hi", ok',
    "🎬",
    "",
    "\t",
    None,
]
USERNAMES = [
    "kiosk",
    "Kiosk",
    "ana",
    " ana",
    "bo",
    "Aa",
    "zoë",
    "😀x",
    *(f"user{index}" for index in range(14)),
]
UNREGISTERED_USERNAMES = ["BB", "abc", "", "𝒳" * 40, "polygenelubricants", None]
PREFERENCES = [
    None,
    [],
    ["Science fiction"],
    ["Action", "Action", "War"],
    ["drama"],
    [" Comedy", ""],
    ["Western"],
]
SCORES = [0.5, 1.0, 2.5, 3.0, 3.0, 3.25, 3.5, 4.0, 4.5, 5.0, 0.0, 10.0]
TIMESTAMPS = [
    -1,
    0,
    1260759144,
    1451606399,
    1451606400,
    1700000000,
    1700000000,
    2**31 - 1,
]

INVALID_INTEGERS = [
    "",
    " 1",
    "1 ",
    "1.0",
    "0x1",
    "١٢",
    "+",
    "99999999999999999999",
    "1e3",
]
EDGE_CASE_SCORES = [
    "4",
    "-4.",
    ".5",
    "4.5E0",
    " 3.5\t",
    "+2",
    "NaN",
    "Infinity",
    "1e999",
    "4d",
    "",
    ".",
    " 4",
]
SEARCH_QUERIES = [
    "night river",
    "NIGHT, night!",
    "the",
    "ghost train of the storm king",
    "夜",
    "cafe",
    "",
    "?!",
    "zzz",
    None,
]
GENRE_SEARCH_QUERIES = [
    "Action",
    "atcion",
    "wr",
    "wa",
    "tv",
    "Scince",
    "science fiction",
    "dramma ",
    "",
    "科幻",
    None,
]


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table as ``<name>.parquet`` and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, table_rows in rows_by_table.items():
        table = tables.TABLES_BY_NAME[name]
        excluded_columns = table.optional + table.bookkeeping
        schema = ", ".join(
            column
            for column in table.schema.split(", ")
            if not column.startswith(excluded_columns)
        )
        pq.write_table(
            make_arrow_table(table_rows, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


# Parameters used by each request kind.
_PARAMETERS_BY_KIND = {
    **dict.fromkeys(["home", "myrate", "stat", "register", "remove_user"], "username"),
    **dict.fromkeys(["info", "mytag"], "username mid"),
    **dict.fromkeys(["tag", "remove_movie"], "mid"),
    **dict.fromkeys(["same", "like"], "mid num"),
    **dict.fromkeys(["rating", "remove_rating"], "uid mid"),
    **dict.fromkeys(["search", "genres"], "arg"),
    "user": "username uid",
    "wish": "username num",
    "guess": "username mid num",
    "newtag": "username mid arg",
    "pref": "username arg",
    "remove_tag": "uid mid arg",
    "top": "arg num",
}
_ARGUMENTS_BY_KIND = {
    "search": SEARCH_QUERIES,
    "genres": GENRE_SEARCH_QUERIES,
    "pref": ["War", "Action,Drama", " a,,b,,", "", ",", None],
    "top": [*LABELS, "action", " War", None],
}
