"""The design matrix: a feature table's labelled rows, with encodings fitted on the train split."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame

from worthline.ml.boosting import BoostedTrees, fit_boosted
from worthline.ml.encoding import Encoding, encode_by_group, fit_encodings
from worthline.ml.learners import TUNED_BOOSTING, Learner
from worthline.ml.splits import Periods, build_labelled_rows, get_feature_columns
from worthline.ml.training_sets import TrainingSets, predict_by_group
from worthline.operators.targets import TARGETS
from worthline.sources.tables import create_small_dataframe


class Design:
    """A feature table prepared for modelling one or more targets.

    Encodings and training sets are computed lazily and shared by every fit. ``features`` is read
    several times, so it should be materialised. To exclude a feature, drop its column; to treat a
    numeric column as categorical, cast it to string. If ``exact_medians`` is false, imputation
    uses approximate medians, which avoids a sort.
    """

    def __init__(
        self,
        features: DataFrame,
        targets: Sequence[str] = TARGETS,
        periods: Periods = Periods(),
        exact_medians: bool = True,
    ):
        self.targets = targets
        self.periods = periods
        self.exact_medians = exact_medians
        self.inputs = get_feature_columns(features)
        self.rows = build_labelled_rows(features, targets, periods)
        self.train = self.rows.filter(periods.is_train())
        self.holdout = self.rows.filter(periods.is_holdout())

    @cached_property
    def encodings(self) -> dict[str, Encoding]:
        """The fitted encoding per target. A target without training rows gets an empty one."""
        fitted = fit_encodings(self.train, "target", self.inputs, self.exact_medians)
        return {target: fitted.get(target, Encoding()) for target in self.targets}

    @cached_property
    def encoded(self) -> DataFrame:
        """The labelled rows of every split with their sparse ``features``."""
        return encode_by_group(self.rows, "target", self.encodings)

    @cached_property
    def training_sets(self) -> TrainingSets:
        """The encoded training rows, one set per target."""
        return TrainingSets(self.encoded.filter(self.periods.is_train()), "target")

    def slot_names(self) -> DataFrame:
        """Return the ``target``, ``slot_index`` and name (``slot``) of every feature slot."""
        slots = [
            (target, index, name)
            for target, encoding in self.encodings.items()
            for index, name in enumerate(encoding.slot_names())
        ]
        schema = "target string, slot_index int, slot string"
        return create_small_dataframe(self.rows.sparkSession, slots, schema)

    def with_encoding(self, target: str, *stages: Transformer) -> PipelineModel:
        """Build a pipeline for raw rows that applies the target's encoding, then ``stages``."""
        return PipelineModel([self.encodings[target], *stages])

    def fit(self, learner: Learner) -> dict[str, PipelineModel]:
        """Fit a model for each target that has training rows."""
        fitted = learner.fit(self.training_sets)
        return {
            target: self.with_encoding(target, model)
            for target, model in fitted.items()
        }

    def fit_tuned(
        self,
        settings: Mapping[str, BoostedTrees] = TUNED_BOOSTING,
        checkpoint_dir: str | None = None,
    ) -> dict[str, PipelineModel]:
        """Fit boosted trees with per-target hyperparameters for each target with training rows.

        If ``checkpoint_dir`` is set, an interrupted fit resumes from its last checkpointed tree.
        """
        fitted = fit_boosted(self.training_sets, settings, checkpoint_dir)
        return {
            target: self.with_encoding(target, model)
            for target, model in fitted.items()
        }

    def predict(self, models: Mapping[str, PipelineModel]) -> DataFrame:
        """Add ``prediction`` to the labelled rows of every split, using each target's model."""
        return predict_by_group(self.rows, "target", models)
