"""Persist encodings and models in a store so that they are published together with its tables."""

from __future__ import annotations

from afterward.ml.classifiers import MODEL_KINDS, RiskModel
from afterward.ml.encoding import Encoding
from afterward.sources.files import Folder
from afterward.sources.store import Store


def save_encoding(store: Store, name: str, encoding: Encoding) -> None:
    """Write ``encoding.json`` and the ordered ``feature_names.json`` to a new folder."""
    part = store.new_part(name)
    folder = Folder(store.spark, store.path(part))
    folder.create_json("encoding.json", encoding.to_json())
    folder.create_json("feature_names.json", encoding.feature_names)
    store.set_note(name, {"part": part})


def load_encoding(store: Store, name: str) -> Encoding:
    return Encoding.from_json(_model_folder(store, name).read_json("encoding.json"))


def save_model(store: Store, name: str, model: RiskModel) -> None:
    with store.transaction():
        save_encoding(store, name, model.encoding)
        model.classifier.save(classifier_path(store, name))
        store.set_note(name, {**store.note(name), "kind": model.kind})


def load_model(store: Store, name: str) -> RiskModel:
    path = classifier_path(store, name)
    kind = store.note(name)["kind"]
    return RiskModel(
        kind, load_encoding(store, name), MODEL_KINDS[kind].fitted_class.load(path)
    )


def classifier_path(store: Store, name: str) -> str:
    """Return the path of the saved classifier. Boosted and neural models use Spark ML's native format."""
    return _model_folder(store, name).child("classifier")


def _model_folder(store: Store, name: str) -> Folder:
    if store.note(name) is None:
        raise LookupError(f"{store.root} holds no '{name}'; train it first.")
    return Folder(store.spark, store.path(store.note(name)["part"]))
