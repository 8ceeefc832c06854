"""A small NetCDF classic (64-bit offset) writer for building test files.

It lays the header out byte by byte with ``struct``, independently of the
reader under test, and leaves data regions as holes that cells are written
into at their offsets, so a global grid over many days costs disk only for
the cells actually written.
"""

from __future__ import annotations

import os
import struct

import numpy as np

NC_TYPE = {"float": (5, ">f4"), "double": (6, ">f8"), "char": (2, "S1"), "int": (4, ">i4"),
           "short": (3, ">i2")}


def _name(text: str) -> bytes:
    raw = text.encode()
    return struct.pack(">i", len(raw)) + raw + b"\0" * (-len(raw) % 4)


def _attrs(attrs) -> bytes:
    if not attrs:
        return struct.pack(">ii", 0, 0)
    out = struct.pack(">ii", 12, len(attrs))
    for name, kind, value in attrs:
        code, dtype = NC_TYPE[kind]
        if kind == "char":
            data = value.encode()
            count = len(data)
        else:
            arr = np.atleast_1d(np.asarray(value, dtype=dtype))
            data, count = arr.tobytes(), arr.size
        out += _name(name) + struct.pack(">ii", code, count) + data + b"\0" * (-len(data) % 4)
    return out


def layout(variable: str, n_days: int, ny: int = 720, nx: int = 1440, fill=1.0e20,
           record: bool = True, with_time: bool = True, dtype: str = "float"):
    """Header bytes, data offsets and sizes of a file holding one gridded variable."""
    dims = [("time", 0 if record else n_days), ("lat", ny), ("lon", nx)]
    data_attrs = [("units", "char", "K")]
    if fill is not None:
        data_attrs.insert(0, ("_FillValue", dtype, fill))
    itemsize = np.dtype(NC_TYPE[dtype][1]).itemsize
    variables = []
    if with_time:
        variables.append(("time", [0], [("units", "char", "days since 2050-01-01")], "double", 8))
    variables.append((variable, [0, 1, 2], data_attrs, dtype, ny * nx * itemsize))

    def header(begins):
        out = b"CDF\x02" + struct.pack(">i", n_days if record else 0)
        out += struct.pack(">ii", 10, len(dims))
        for name, size in dims:
            out += _name(name) + struct.pack(">i", size)
        out += struct.pack(">ii", 0, 0)
        out += struct.pack(">ii", 11, len(variables))
        for (name, ids, attrs, kind, vsize), begin in zip(variables, begins):
            out += _name(name) + struct.pack(">i", len(ids))
            out += b"".join(struct.pack(">i", i) for i in ids)
            out += _attrs(attrs) + struct.pack(">ii", NC_TYPE[kind][0],
                                               vsize if record else vsize * n_days)
            out += struct.pack(">q", begin)
        return out

    size = len(header([0] * len(variables)))
    begins, offset = [], size
    for _, _, _, _, vsize in variables:
        begins.append(offset)
        offset += vsize if record else vsize * n_days
    record_size = sum(v[4] for v in variables) if record else None
    data_begin = begins[-1]
    day_stride = record_size if record else ny * nx * itemsize
    total = size + (record_size * n_days if record else sum(v[4] * n_days for v in variables))
    return {"header": header(begins), "data_begin": data_begin, "day_stride": day_stride,
            "nx": nx, "itemsize": itemsize, "np_dtype": NC_TYPE[dtype][1],
            "total": total, "time_begin": begins[0] if with_time else None}


def create(path: str, spec: dict) -> None:
    """Write the header and size the file; the data is left as holes."""
    with open(path, "wb") as f:
        f.write(spec["header"])
        f.truncate(spec["total"])


def write_cells(path: str, spec: dict, day, y, x, values) -> None:
    """Write values at ``(day, y, x)`` positions of an existing file."""
    fd = os.open(path, os.O_RDWR)
    try:
        offsets = (spec["data_begin"] + np.asarray(day, np.int64) * spec["day_stride"]
                   + (np.asarray(y, np.int64) * spec["nx"] + np.asarray(x, np.int64))
                   * spec["itemsize"])
        data = np.asarray(values, dtype=spec["np_dtype"])
        for i, off in enumerate(offsets.tolist()):
            os.pwrite(fd, data[i:i + 1].tobytes(), off)
    finally:
        os.close(fd)


def write_days(path: str, spec: dict, values: np.ndarray) -> None:
    """Write whole days, indexed ``(day, y, x)``, over an existing file."""
    with open(path, "r+b") as f:
        for day, grid in enumerate(values):
            f.seek(spec["data_begin"] + day * spec["day_stride"])
            f.write(grid.astype(spec["np_dtype"]).tobytes())
