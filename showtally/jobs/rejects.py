"""Quarantine rejected input in tables published alongside the results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from showtally.errors import RejectedInputError
from showtally.sources.published import publish_all


def publish_with_rejects(
    tables: Mapping[str, DataFrame],
    rejects: Mapping[str, DataFrame],
    output: str | None,
    *,
    strict: bool,
) -> dict[str, DataFrame]:
    """Publish the result and reject tables under their names and return the result tables.

    Strict mode publishes the reject tables first and raises :class:`RejectedInputError` if any is
    non-empty, leaving previously published results unchanged.
    """
    # Rebalance to avoid small files when many scan tasks each emit a few rejects.
    rejects = {
        name: rejected_df.hint("rebalance") for name, rejected_df in rejects.items()
    }
    if not strict:
        published = publish_all({**rejects, **tables}, output)
        return {name: published[name] for name in tables}
    for name, rejected_df in publish_all(rejects, output).items():
        if sample_row := rejected_df.first():
            raise RejectedInputError(
                f"{rejected_df.count()} in {name}, such as {sample_row.asDict()}"
            )
    return publish_all(tables, output)
