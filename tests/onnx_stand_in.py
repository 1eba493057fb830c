"""A stub ONNX model for testing the pretrained-model code path.

It consists of a tokenizer whose vocabulary holds the sentiment cues and a graph that sums one pair of logits per
token. Its files, inputs and output match an exported transformer, so tests exercise the real loading, padding,
batching and fallback code. The protobuf messages are encoded by hand using field numbers from the public onnx.proto.
"""

import json
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

FLOAT, INT64 = 1, 7
LABELS = ["Negative", "Positive"]
# A small per-token bias classifies text without cues as positive, matching the cue model.
OTHER_TOKEN_LOGITS = [0.0, 0.001]
CUE_LOGITS = {"negative": [1.0, 0.0], "positive": [0.0, 1.0]}


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: int
) -> bytes:
    attribute_fields = [
        (5, _encode_message((1, name), (3, value), (20, 2)))
        for name, value in attributes.items()
    ]
    return _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type), *attribute_fields
    )


def _encode_tensor(name: str, data_type: int, values: np.ndarray) -> bytes:
    return _encode_message(
        *((1, size) for size in values.shape),
        (2, data_type),
        (8, name),
        (9, values.tobytes())
    )


def _encode_value_info(name: str, data_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, data_type)))))
    )


def _encode_model(token_logits: np.ndarray) -> bytes:
    graph = _encode_message(
        (1, _encode_node("Gather", ["token_logits", "input_ids"], "each")),
        (1, _encode_node("Cast", ["attention_mask"], "flat_mask", to=FLOAT)),
        (1, _encode_node("Unsqueeze", ["flat_mask", "label_axis"], "mask")),
        (1, _encode_node("Mul", ["each", "mask"], "unpadded")),
        (
            1,
            _encode_node("ReduceSum", ["unpadded", "token_axis"], "logits", keepdims=0),
        ),
        (2, "stand_in"),
        (5, _encode_tensor("token_logits", FLOAT, token_logits.astype("<f4"))),
        (5, _encode_tensor("token_axis", INT64, np.array([1], "<i8"))),
        (5, _encode_tensor("label_axis", INT64, np.array([2], "<i8"))),
        (11, _encode_value_info("input_ids", INT64)),
        (11, _encode_value_info("attention_mask", INT64)),
        (12, _encode_value_info("logits", FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def write_stub_model(model_dir: Path, cue_effects: dict[str, str]) -> str:
    """Write a stub model for the given cue-to-effect mapping and return its directory.

    A 'fail' cue gets a token ID outside the logits table, so the runtime raises an error when it encounters one.
    """
    tokenizer = Tokenizer(models.WordLevel({"[PAD]": 0, "[UNK]": 1}, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    scored_cues = sorted(
        cue for cue, effect in cue_effects.items() if effect in CUE_LOGITS
    )
    tokenizer.add_tokens(scored_cues)
    token_logits = np.tile(OTHER_TOKEN_LOGITS, (tokenizer.get_vocab_size(), 1))
    for cue in scored_cues:
        token_logits[tokenizer.token_to_id(cue)] = CUE_LOGITS[cue_effects[cue]]
    tokenizer.add_tokens(
        sorted(cue for cue, effect in cue_effects.items() if effect == "fail")
    )
    files = {
        "model.onnx": _encode_model(token_logits),
        "tokenizer.json": tokenizer.to_str().encode(),
        "config.json": json.dumps({"id2label": dict(enumerate(LABELS))}).encode(),
    }
    model_dir.mkdir()
    for name, content in files.items():
        (model_dir / name).write_bytes(content)
    return str(model_dir)
