"""Hooks: named transformations, selected in the control table and run just before the silver write."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedworks.errors import UnknownHookError
from feedworks.functions.text import mask_digits

Hooks = Mapping[str, Callable[[DataFrame], DataFrame]]


def apply_hook(df: DataFrame, name: str | None, hooks: Hooks) -> DataFrame:
    """Apply the hook registered under exactly ``name``. A missing or blank name is a no-op.

    Only registered functions can run, so editing the control table cannot execute arbitrary code.
    """
    if not (name or "").strip():
        return df
    if name not in hooks:
        raise UnknownHookError(
            f"The hook {name!r} is not among those registered: {sorted(hooks)}."
        )
    return df.transform(hooks[name])


def mask_contacts(customers: DataFrame) -> DataFrame:
    """Mask all but the last four digits of ``phone_number``. This is a built-in hook."""
    return customers.withColumn("phone_number", mask_digits(col("phone_number")))


DEFAULT_HOOKS: Hooks = {"mask_contacts": mask_contacts}
