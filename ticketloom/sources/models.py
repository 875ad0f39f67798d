"""Cache fitted MLlib pipelines in a workspace."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.ml import PipelineModel

from ticketloom.sources.files import digest
from ticketloom.sources.workspace import Output, Workspace


class CachedPipelineModel:
    """Fit and save a pipeline, or reuse the saved model if its cache key and settings match."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        stamp: str,
        fit: Callable[[], PipelineModel],
        settings: Mapping[str, object] | None = None,
    ):
        self._pipeline: PipelineModel | None = None

        def build(output: Output) -> None:
            self._pipeline = fit()
            self._pipeline.save(f"{output.path}/model")
            if settings:
                output.write_json("settings", settings)

        self.path = (
            f"{workspace.ensure(name, digest(stamp, settings), build).path}/model"
        )

    @property
    def pipeline(self) -> PipelineModel:
        """The fitted model, loaded lazily on first access."""
        if self._pipeline is None:
            self._pipeline = PipelineModel.load(self.path)
        return self._pipeline
