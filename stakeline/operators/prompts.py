"""Prompt templates and text model adapters."""

import json
import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stakeline.sources.folder import Folder

log = logging.getLogger(__name__)

MAX_SENTENCES = 10

# Default sampling parameters for the text model.
TEMPERATURE = 0.2
MAX_OUTPUT_TOKENS = 512

_PLACEHOLDER = re.compile(r"\{\{\s*(\w+)\s*\}\}")

TextModel = Callable[[Column], Column]


@dataclass(frozen=True)
class PromptTemplate:
    """The wording of a prompt, with ``{{ question }}``, ``{{ context }}`` and ``{{ facts }}``."""

    system: str = (
        "You answer questions about betting rules and live betting activity. "
        "Use only the passages and facts below, and say so if they do not hold the answer."
    )
    user: str = (
        "Question:\n{{ question }}\n\n"
        "Passages:\n{{ context }}\n\n"
        "Games with the highest stake in the last six hours:\n{{ facts }}"
    )
    max_sentences: int = MAX_SENTENCES

    @classmethod
    def load(cls, path: str | None, name: str = "default") -> Self:
        """Load a template from a JSON or YAML file, or use the built-in one if there is no file.

        The file can be on any filesystem Spark can read. It maps template names to ``system``,
        ``user`` and ``postprocess.max_sentences``.
        """
        if path is None:
            return cls()
        if not (file := Folder(SparkSession.active(), path)).exists():
            log.warning(
                "There is no template at %s, so the built-in one is used", file.path
            )
            return cls()
        config = _parse_file(file)[name]
        max_sentences = config.get("postprocess", {}).get(
            "max_sentences", MAX_SENTENCES
        )
        return cls(
            config.get("system", cls.system),
            config.get("user", cls.user),
            max_sentences,
        )

    def fill(self, **values: Column) -> Column:
        """Render the prompt. Placeholders inside the substituted values are not expanded."""
        parts = _PLACEHOLDER.split("\n\n".join(filter(None, (self.system, self.user))))
        if unknown := set(parts[1::2]) - set(values):
            raise ValueError(
                f"Unknown placeholders in the prompt template: {sorted(unknown)}"
            )
        return F.concat(
            *(values[part] if i % 2 else F.lit(part) for i, part in enumerate(parts))
        )


def recorded_model(prompt: Column) -> Column:
    """Stub text model that ignores the prompt and returns the request's ``model_reply``."""
    return F.col("model_reply")


def client_model(
    client_factory: Callable[[], Callable[..., str | None]],
    temperature: float = TEMPERATURE,
    max_output_tokens: int = MAX_OUTPUT_TOKENS,
) -> TextModel:
    """Create a text model that calls an external service from the executors.

    Args:
        client_factory: called once per task. Returns a function that takes a prompt and the keyword
            arguments ``temperature`` and ``max_output_tokens``, and returns the reply.
    """
    sampling_params = {
        "temperature": temperature,
        "max_output_tokens": max_output_tokens,
    }

    @F.arrow_udf("string")
    def reply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = client_factory()
        for prompts in batches:
            replies = [
                client(prompt, **sampling_params) for prompt in prompts.to_pylist()
            ]
            yield pa.array(replies, pa.string())

    # Mark the UDF nondeterministic so the optimizer cannot repeat the call at each use of the reply.
    return reply.asNondeterministic()


def _parse_file(file: Folder) -> dict:
    text = file.read_text()
    if not file.path.endswith((".yaml", ".yml")):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            f"Install PyYAML to read {file.path}, or write it as JSON"
        ) from error
    return yaml.safe_load(text)
