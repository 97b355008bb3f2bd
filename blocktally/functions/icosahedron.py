"""Static lookup tables for H3 base cell projections and adjacency.

The grid is an aperture-7 hexagon lattice drawn on the faces of an icosahedron and projected from the
centre of the sphere (Sahr, White and Kimerling, "Geodesic Discrete Global Grid Systems", 2003). Its
122 base cells lie on the lattice points of the faces and are numbered from north to south, so both
tables can be derived from the orientation of the faces. ``operators.grid`` joins them to data.

Points in a face's plane are complex numbers: the face centre is 0, neighbouring base cells are 1
apart, and the three corners lie at distance 2, the first one on the real axis.
"""

from __future__ import annotations

import cmath
import math
from functools import cache

import numpy as np

# The 20 faces of the H3 icosahedron: latitude and longitude of the centre, and the azimuth from
# the centre to the first corner, in radians.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# A base cell on an edge or corner takes its orientation from one adjacent face, its home face. These are
# the faces that own their edge at 60, 180 and 300 degrees, and those that own their first corner.
EDGE_OWNERS = {
    60: (0, 1, 2, 3, 4, 10, 11, 12, 13, 14),
    180: (0, 1, 2, 3, 4, 15, 16, 17, 18, 19),
    300: (5, 6, 7, 8, 9, 15, 16, 17, 18, 19),
}
CORNER_OWNERS = (0, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 19)

# Digits of a cell's six outer children, counter-clockwise from the real axis; 0 is the centre child.
CCW_DIGITS = (4, 6, 2, 3, 1, 5)

# A pentagon's five sectors, clockwise from the one on its home face. Pentagons have no digit 1.
PENTAGON_SECTORS = (3, 2, 6, 4, 5)


def _unit_direction(degrees: float) -> complex:
    return cmath.rect(1, math.radians(degrees))


def digit_offset(digit: int, resolution: int) -> complex:
    """Return the offset from a parent's centre to child ``digit``. Odd resolutions are rotated by about 19 degrees."""
    if digit not in CCW_DIGITS:
        return 0j
    rotation = math.asin(math.sqrt(3 / 28)) * (resolution % 2)
    return _unit_direction(60 * CCW_DIGITS.index(digit)) * cmath.rect(
        7 ** (-resolution / 2), rotation
    )


@cache
def _compute_face_corners() -> np.ndarray:
    """Return the unit vectors of each face's corners, counter-clockwise, indexed by [face, corner, axis]."""
    lat, lng, azimuth = np.array(FACES).T
    centre = np.stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1
    )[:, None]
    east = np.stack([-np.sin(lng), np.cos(lng), np.zeros_like(lng)], axis=1)[:, None]
    bearing = (azimuth[:, None] - np.radians([0, 120, 240]))[..., None]
    corners = centre + (3 - math.sqrt(5)) * (
        np.cos(bearing) * np.cross(centre, east) + np.sin(bearing) * east
    )
    return corners / np.linalg.norm(corners, axis=2, keepdims=True)


def _find_opposite_corners(corners: np.ndarray) -> np.ndarray:
    """Reflect each corner of a face across its opposite edge, giving the far corner of the adjacent face."""
    normals = np.cross(np.roll(corners, 1, axis=0), np.roll(corners, 2, axis=0))
    normals /= np.linalg.norm(normals, axis=1, keepdims=True)
    return corners - 2 * normals * (corners * normals).sum(axis=1, keepdims=True)


def _build_projection(
    corners: np.ndarray, origin: complex, turn: complex = 1
) -> np.ndarray:
    """Build the mapping from offsets around a base cell's centre to 3D points: nine coefficients per face corner.

    The first three give the corner's barycentric weight as ``a + b*x + c*y``. A point is the weighted
    sum of the corner vectors, which are the next three. A negative weight means that the point lies beyond
    the opposite edge; weighting the last three instead maps it onto the adjacent face.
    """
    axes = np.array([_unit_direction(-degrees) for degrees in (0, 120, 240)])
    weights = (
        np.stack(
            [1 + (origin * axes).real, (turn * axes).real, (1j * turn * axes).real],
            axis=1,
        )
        / 3
    )
    return np.hstack(
        [
            weights,
            corners,
            corners.sum(axis=0) - corners - _find_opposite_corners(corners),
        ]
    )


def _project_to_sphere(projection: np.ndarray, offset: complex) -> np.ndarray:
    weights = projection[:, :3] @ (1, offset.real, offset.imag)
    point = weights @ np.where(
        weights[:, None] >= 0, projection[:, 3:6], projection[:, 6:]
    )
    return point / np.linalg.norm(point)


@cache
def _locate_base_cells() -> list[tuple[int, complex]]:
    """Return each base cell's home face and position on that face, ordered by base cell number."""
    cells = [
        (face, position)
        for face in range(len(FACES))
        for position in (
            0j,
            _unit_direction(0),
            _unit_direction(120),
            _unit_direction(240),
        )
    ]
    cells += [
        (face, _unit_direction(degrees))
        for degrees, faces in EDGE_OWNERS.items()
        for face in faces
    ]
    cells += [(face, 2 + 0j) for face in CORNER_OWNERS]
    return sorted(
        cells,
        key=lambda cell: -_project_to_sphere(
            _build_projection(_compute_face_corners()[cell[0]], cell[1]), 0j
        )[2],
    )


@cache
def pentagons() -> tuple[int, ...]:
    """Return the numbers of the twelve pentagon base cells, which lie on the icosahedron's corners."""
    return tuple(
        base for base, (_, position) in enumerate(_locate_base_cells()) if position == 2
    )


@cache
def charts() -> dict[tuple[int, int], np.ndarray]:
    """Return the projection coefficients for each (base cell, sector).

    A hexagon has only sector 0. For a pentagon's descendants the sector is the leading non-zero digit, and
    each sector is projected from the face that contains most of it.
    """
    projections = {}
    for base, (face, position) in enumerate(_locate_base_cells()):
        corners = _compute_face_corners()[face]
        projections[base, 0] = _build_projection(corners, position)
        for sector in PENTAGON_SECTORS if base in pentagons() else ():
            projections[base, sector] = _build_projection(
                corners, position, turn=-1 / digit_offset(sector, 0)
            )
            corners = np.stack(
                [corners[0], _find_opposite_corners(corners)[2], corners[1]]
            )
    return projections


@cache
def crossings() -> dict[tuple[int, int], tuple[int, int, int]]:
    """Return the base cell adjacency table.

    Maps each (base cell, direction digit) to the neighbouring base cell, the digit for the reverse direction,
    and the number of 60-degree counter-clockwise rotations applied to directions when crossing the boundary.
    """
    centres = np.array(
        [
            _project_to_sphere(charts()[base, 0], 0j)
            for base in range(len(_locate_base_cells()))
        ]
    )
    neighbours = {}
    for (base, sector), projection in charts().items():
        directions = (
            CCW_DIGITS if base not in pentagons() else (sector,) if sector else ()
        )
        for digit in directions:
            neighbours[base, digit] = int(
                np.argmax(
                    centres @ _project_to_sphere(projection, digit_offset(digit, 0))
                )
            )
    digit_by_pair = {
        (base, neighbour): digit for (base, digit), neighbour in neighbours.items()
    }
    return {
        (base, digit): (
            neighbour,
            digit_by_pair[neighbour, base],
            (
                CCW_DIGITS.index(digit_by_pair[neighbour, base])
                - CCW_DIGITS.index(digit)
                - 3
            )
            % 6,
        )
        for (base, digit), neighbour in neighbours.items()
    }
