"""Sentiment classifiers: functions that map a list of texts to one ``(label, confidence)`` pair per text."""

import json
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np

Prediction = tuple[str, float]
Classifier = Callable[[list[str]], Sequence[Prediction]]

ERROR_PREDICTION: Prediction = ("ERROR", 0.0)


def classify_in_batches(
    classify: Classifier, texts: list[str | None], batch_size: int
) -> list[Prediction | None]:
    """Return a prediction for each text, passing ``None`` through. Texts are batched by length to reduce padding."""
    predictions = [None] * len(texts)
    indices = sorted(
        (idx for idx, text in enumerate(texts) if text is not None),
        key=lambda idx: len(texts[idx]),
    )
    for start in range(0, len(indices), batch_size):
        batch = indices[start : start + batch_size]
        for idx, prediction in zip(
            batch, _classify_with_bisection(classify, [texts[idx] for idx in batch])
        ):
            predictions[idx] = prediction
    return predictions


def _classify_with_bisection(
    classify: Classifier, texts: list[str]
) -> list[Prediction]:
    """Classify a batch, bisecting on failure to isolate the failing texts, which get ``ERROR_PREDICTION``."""
    try:
        return [
            (str(label), float(score))
            for _, (label, score) in zip(texts, classify(texts), strict=True)
        ]
    except MemoryError:
        raise
    except Exception:
        if len(texts) == 1:
            return [ERROR_PREDICTION]
    mid = len(texts) // 2
    return _classify_with_bisection(classify, texts[:mid]) + _classify_with_bisection(
        classify, texts[mid:]
    )


def load_cue_classifier(cue_effects: dict[str, str]) -> Classifier:
    """Build a classifier that counts distinct positive and negative cues in one pass and raises on a 'fail' cue."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for cue in cue_effects:
        automaton.add_word(cue, cue)
    automaton.make_automaton()

    def predict(text: str) -> Prediction:
        counts = Counter(
            cue_effects[cue]
            for cue in {cue for _, cue in (automaton.iter(text) if cue_effects else ())}
        )
        if counts["fail"]:
            raise ValueError("The text holds a cue that the model cannot score.")
        positive = counts["positive"]
        negative = counts["negative"]
        label = "Positive" if positive >= negative else "Negative"
        return label, (max(positive, negative) + 1) / (positive + negative + 2)

    return lambda texts: [predict(text) for text in texts]


def load_onnx_classifier(files: dict[str, bytes]) -> Classifier:
    """A text classifier exported to ONNX, from its ``model.onnx``, ``tokenizer.json`` and ``config.json``."""
    import onnxruntime
    from tokenizers import Tokenizer

    labels = json.loads(files["config.json"])["id2label"]
    tokenizer = Tokenizer.from_str(files["tokenizer.json"].decode())
    if tokenizer.padding is None:
        tokenizer.enable_padding()
    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    # Log only fatal errors. Failures are raised anyway, and bisecting a batch would log them again at every split.
    options.log_severity_level = 4
    session = onnxruntime.InferenceSession(bytes(files["model.onnx"]), options)
    encoding_fields = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }
    input_fields = {
        model_input.name: encoding_fields[model_input.name]
        for model_input in session.get_inputs()
    }

    def classify(texts: list[str]) -> list[Prediction]:
        encodings = tokenizer.encode_batch_fast(texts)
        inputs = {
            name: np.int64([getattr(enc, field) for enc in encodings])
            for name, field in input_fields.items()
        }
        logits = session.run(None, inputs)[0].astype(np.float64)
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            (labels[str(label_id)], score)
            for label_id, score in zip(logits.argmax(axis=1), confidence)
        ]

    return classify


def load_transformers_classifier(name_or_path: str) -> Classifier:
    """Load a Hugging Face text classifier. Requires the optional ``transformers`` package on the executors."""
    from transformers import pipeline

    model = pipeline("text-classification", model=name_or_path)
    return lambda texts: [
        (result["label"], result["score"])
        for result in model(texts, batch_size=len(texts))
    ]
