"""Tests that patch records, TFRecord files and JSON payloads match the brute-force SQL reference."""

import gzip
import json
import math
import struct

import numpy as np
import pytest
from google.protobuf import descriptor_pb2, message_factory, text_format
from furrow.sources.tables import Table

# Subset of `tf.train.Example` needed for float features. Protobuf encodes a map as repeated entries on the wire.
EXAMPLE_PROTO = """
    name: "example.proto" syntax: "proto3"
    message_type { name: "FloatList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
    message_type { name: "Feature" field { name: "float_list" number: 2 type_name: "FloatList" } }
    message_type { name: "Entry" field { name: "key" number: 1 type: TYPE_STRING }
                                 field { name: "value" number: 2 type_name: "Feature" } }
    message_type { name: "Features" field { name: "feature" number: 1 label: LABEL_REPEATED type_name: "Entry" } }
    message_type { name: "Example" field { name: "features" number: 1 type_name: "Features" } }
"""


def crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def read_examples(path):
    """Yield each record of a gzipped TFRecord file as a dictionary, verifying its checksums."""
    message_classes = message_factory.GetMessages(
        [text_format.Parse(EXAMPLE_PROTO, descriptor_pb2.FileDescriptorProto())]
    )

    def verify_checksum(data):
        crc = crc32c(data)
        assert stream.read(4) == struct.pack(
            "<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF
        )
        return data

    with gzip.open(path) as stream:
        while length_bytes := stream.read(8):
            record = verify_checksum(
                stream.read(struct.unpack("<Q", verify_checksum(length_bytes))[0])
            )
            entries = message_classes["Example"].FromString(record).features.feature
            yield {entry.key: list(entry.value.float_list.value) for entry in entries}


def flatten_as_float32(patch):
    return np.array(patch, np.float32).ravel().tolist()


def test_crc32c_matches_standard_check_value():
    assert crc32c(b"123456789") == 0xE3069283
