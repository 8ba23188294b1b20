"""Load the source, output locations and policy from a TOML settings file."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

from pyspark.sql import SparkSession

from course_audit.policy import Policy
from course_audit.sources.database import Database
from course_audit.sources.site import Site, Source, open_site


class SettingsError(ValueError):
    """Raised when the settings are incomplete or invalid."""


@dataclass(frozen=True)
class Settings:
    """Run settings. Each stateful job gets a subfolder of `state_folder`, which defaults to `<report_folder>/state`."""

    source: Source
    report_folder: str
    policy: Policy = Policy()
    state_folder: str | None = None

    def __post_init__(self) -> None:
        if not self.source:
            raise SettingsError("no source is set: name a snapshot or a database")
        if not self.report_folder:
            raise SettingsError("no report_folder is set")

    def job_folder(self, job_name: str) -> str:
        return f"{self.state_folder or f'{self.report_folder}/state'}/{job_name}"

    def site(self, spark: SparkSession) -> Site:
        """Open the source with this policy. Unless it is already a `Site`, use the index from `index_content_tree`."""
        index_folder = (
            None
            if isinstance(self.source, Site)
            else self.job_folder("index_content_tree")
        )
        return open_site(spark, self.source, self.policy, index_folder)


def load_settings(path: str | os.PathLike) -> Settings:
    """Read a settings file; `settings.example.toml` shows its keys. A misspelt key is an error."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    sections = [section.name for section in fields(Policy)]
    _validate_keys(
        config,
        ["snapshot", "database", "report_folder", "state_folder", *sections],
        "the settings",
    )
    if "snapshot" in config and "database" in config:
        raise SettingsError("name either a snapshot or a database, not both")
    source = (
        _parse_database(config["database"])
        if "database" in config
        else config.get("snapshot")
    )
    policy = Policy(
        **{name: _parse_rules(name, config.get(name, {})) for name in sections}
    )
    return Settings(
        source, config.get("report_folder"), policy, config.get("state_folder")
    )


def _parse_rules(section: str, overrides: Mapping[str, Any]) -> Any:
    """Build one policy section by validating `overrides` and applying them to its defaults."""
    defaults = getattr(Policy(), section)
    _validate_keys(
        overrides, [field.name for field in fields(defaults)], f"[{section}]"
    )
    for key, value in overrides.items():
        if _get_setting_type(_lists_to_tuples(value)) is not _get_setting_type(
            getattr(defaults, key)
        ):
            raise SettingsError(
                f"[{section}] {key} must be of the same kind as {getattr(defaults, key)!r}"
            )
    return replace(
        defaults, **{key: _lists_to_tuples(value) for key, value in overrides.items()}
    )


def _parse_database(config: Mapping[str, Any]) -> Database:
    """Parse `[database]`. The password comes from the environment variable named by `password_env`, not the file."""
    _validate_keys(
        config,
        ["password_env", *(field.name for field in fields(Database))],
        "[database]",
    )
    config = dict(config)
    if not config.get("url"):
        raise SettingsError("[database] has no url")
    if env_var := config.pop("password_env", None):
        if env_var not in os.environ:
            raise SettingsError(f"the environment variable {env_var} is not set")
        config["properties"] = {
            **config.get("properties", {}),
            "password": os.environ[env_var],
        }
    return Database(**config)


def _validate_keys(
    config: Mapping[str, Any], allowed_keys: list[str], location: str
) -> None:
    if unknown_keys := sorted(set(config) - set(allowed_keys)):
        raise SettingsError(f"unknown key in {location}: {', '.join(unknown_keys)}")


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _get_setting_type(value: Any) -> type:
    return float if type(value) is int else type(value)
