"""Read hand-written training job configurations from JSON or YAML files."""

import json
import re
import string
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from hostsieve.runtime import create_small_dataframe
from hostsieve.sources import files
from hostsieve.sources.tables import SCHEMAS

JOB_LIST_SUFFIXES = (".json", ".yaml", ".yml")


def read_job_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a base config into the `job_configs` schema: one row per override in `jobs`, or one row if there are none."""
    content = files.read_bytes(files.qualify_path(spark, path))
    base_config = (
        json.loads(content) if path.endswith(".json") else _parse_yaml(content)
    )
    overrides = base_config.pop("jobs", None) or [{}]
    common_fields = {
        "suite": PurePosixPath(path).stem,
        "base_config": json.dumps(base_config),
    }
    jobs = [
        common_fields | {"job_id": job_id, "overrides": json.dumps(job)}
        for job_id, job in enumerate(overrides, 1)
    ]
    return create_small_dataframe(spark, jobs, SCHEMAS["job_configs"])


def _parse_yaml(content: bytes) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "reading YAML needs PyYAML; install it, or write the list as JSON"
        ) from error

    class Loader(yaml.SafeLoader):
        """SafeLoader that parses values such as 3e-5 as floats; YAML 1.1 treats them as strings."""

    Loader.add_implicit_resolver(
        "tag:yaml.org,2002:float",
        re.compile(r"\d+(\.\d*)?[eE][-+]?\d+$"),
        string.digits,
    )
    return yaml.load(content, Loader)
