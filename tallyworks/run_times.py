"""Default run and as-of timestamps, used when the caller does not provide them.

A scheduler can pin them through environment variables, so that all jobs in a run and its reruns use the same values.
"""

import os
from datetime import UTC, datetime

RUN_TIME_ENV_VAR = "TALLYWORKS_RUN_TIME"
AS_OF_ENV_VAR = "TALLYWORKS_AS_OF"


def default_run_time() -> datetime:
    """Return `$TALLYWORKS_RUN_TIME` (ISO format), falling back to the current time in the local time zone."""
    return _read_env_datetime(RUN_TIME_ENV_VAR) or datetime.now().astimezone()


def default_as_of() -> datetime:
    """Return the timestamp for point-in-time reports: `$TALLYWORKS_AS_OF`, or the current UTC time if unset."""
    return _read_env_datetime(AS_OF_ENV_VAR) or datetime.now(UTC)


def _read_env_datetime(env_var: str) -> datetime | None:
    value = os.environ.get(env_var)
    return datetime.fromisoformat(value) if value else None
