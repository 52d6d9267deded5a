"""Lexical path operations on string columns, with no file system access."""

import posixpath

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    lit,
    regexp_replace,
    rtrim,
    size,
    split,
    substr,
    substring_index,
    translate,
    try_element_at,
    when,
)


def normalize_separators(path: Column) -> Column:
    """Replace backslashes with forward slashes."""
    return translate(path, "\\", "/")


def normalize_path(path: Column) -> Column:
    """Normalize a path lexically, collapsing `.`, `..` and redundant slashes."""
    is_absolute = path.startswith("/")

    def resolve_component(acc: Column, component: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        return (
            when(component.isin("", "."), acc)
            .when(
                (component == "..") & (previous != ".."), F.slice(acc, 1, size(acc) - 1)
            )
            .when((component == "..") & is_absolute, acc)
            .otherwise(array_append(acc, component))
        )

    def join_components(components: Column) -> Column:
        return (
            when(is_absolute, concat(lit("/"), array_join(components, "/")))
            .when(size(components) == 0, ".")
            .otherwise(array_join(components, "/"))
        )

    return aggregate(
        split(path, "/"),
        array().cast("array<string>"),
        resolve_component,
        join_components,
    )


def basename(clean_path: Column) -> Column:
    """Return the last component of a normalized path, or "/" for the root."""
    return when(clean_path == "/", "/").otherwise(substring_index(clean_path, "/", -1))


def dirname(clean_path: Column) -> Column:
    """Return the directory portion of a normalized path."""
    return (
        when(~clean_path.contains("/"), ".")
        .when(clean_path.rlike(r"\A/[^/]*\z"), "/")
        .otherwise(regexp_replace(clean_path, r"/[^/]*\z", ""))
    )


def stem(clean_path: Column) -> Column:
    """Return the basename of a normalized path without its final extension."""
    return regexp_replace(basename(clean_path), r"\.[^.]*\z", "")


def relative_to(clean_path: Column, base: str) -> Column:
    """Make a normalized path relative to the absolute directory `base`; null if already relative."""
    if not base.startswith("/"):
        raise ValueError(f"the base folder must be absolute, got {base!r}")
    components = [
        component for component in posixpath.normpath(base).split("/") if component
    ]
    dir_path = concat(rtrim(clean_path, lit("/")), lit("/"))
    candidates = []
    for levels_up in range(len(components) + 1):
        ancestor = "/".join(["", *components[: len(components) - levels_up], ""])
        relative_path = concat(
            lit("../" * levels_up), substr(dir_path, lit(len(ancestor) + 1))
        )
        candidates.append(when(dir_path.startswith(ancestor), relative_path))
    shortest = rtrim(coalesce(*candidates), lit("/"))
    return when(shortest == "", ".").otherwise(shortest)
