"""The ten-row edge CSV: every rule of the mart exercised once.

All rows are made up for the tests. The header is meaningless on purpose, to show
that fields bind by position.
"""

from __future__ import annotations

EDGE_CSV = """h01,h02,h03,h04,h05,h06,h07,h08,h09,h10,h11,h12,h13,h14,h15,h16,h17,h18
1,Femenino,Estudiante,Montevideo,DGEIP,Primaria,4,Urbana,Quintil 1,2025,10,2,1,100,5,20,3,1
1,Femenino,Estudiante,Montevideo,DGEIP,Primaria,3,Urbana,Quintil 1,2024,8,1,0,80,4,10,0,0
2,Masculino,Estudiante,Sin Datos,DGES,"Media, básica",7,Sin Datos,Sin Dato,2025,20,5,2,16777217,,,1,0
10,Femenino,Estudiante,Sin Dato,DGETP,"Media, básica",7,Sin Dato,Sin Dato,2025,0,0,0,0,"","",,
3,Femenino,Estudiante,Río Negro,DGEIP,Primaria,4,Rural,Quintil 5,2024,6,1,0,30,2,4,0,0
3,Masculino,Estudiante,Rocha,DGEIP,Primaria,5,Rural,Quintil 5,02025,7,1,0,1e3,2,4.5,0,0
4,Masculino,Docente,Rocha,DGEIP,Primaria,,,Sin Datos,2025,1,0,0,5,,,,
5,,Estudiante,Montevideo,DGEIP,Primaria,4,Urbana,Quintil 1,2025,3,0,0,9,1,1,0,0
5,,Estudiante,Montevideo,DGEIP,Primaria,4,Urbana,Quintil 1,2025,3,0,0,9,1,1,0,0
,Femenino,Estudiante,Montevideo,DGEIP,Primaria,4,Sin Datos,Quintil 1,,2,0,0,4,,,,
"""

N = None

DIM_TIEMPO = [(1, 2024), (2, 2025), (3, N)]
DIM_GEOGRAFICA = [
    (1, "Montevideo", "Sin Dato"),
    (2, "Montevideo", "Urbana"),
    (3, "Rocha", "Rural"),
    (4, "Rocha", N),
    (5, "Río Negro", "Rural"),
    (6, "Sin Dato", "Sin Dato"),
]
DIM_CONTEXTO = [
    (1, "DGEIP", "Primaria", "3", "Quintil 1"),
    (2, "DGEIP", "Primaria", "4", "Quintil 1"),
    (3, "DGEIP", "Primaria", "4", "Quintil 5"),
    (4, "DGEIP", "Primaria", "5", "Quintil 5"),
    (5, "DGEIP", "Primaria", N, "Sin Datos"),
    (6, "DGES", "Media, básica", "7", "Sin Dato"),
    (7, "DGETP", "Media, básica", "7", "Sin Dato"),
]
DIM_ESTUDIANTE = [
    (1, "1", "Femenino"),
    (2, "10", "Femenino"),
    (3, "2", "Masculino"),
    (4, "3", "Femenino"),
    (5, "3", "Masculino"),
    (6, "4", "Masculino"),
    (7, "5", N),
    (8, N, "Femenino"),
]
FACT_ACTIVIDAD = [
    (1, 1, 2, 1, 8.0, 1.0, 0.0, 80.0, 4.0, 10.0, 0.0, 0.0),
    (1, 2, 2, 2, 10.0, 2.0, 1.0, 100.0, 5.0, 20.0, 3.0, 1.0),
    (2, 2, 6, 7, 0.0, 0.0, 0.0, 0.0, N, N, N, N),
    (3, 2, N, 6, 20.0, 5.0, 2.0, 16777217.0, N, N, 1.0, 0.0),
    (4, 1, 5, 3, 6.0, 1.0, 0.0, 30.0, 2.0, 4.0, 0.0, 0.0),
    (4, 2, 3, 4, 7.0, 1.0, 0.0, 1000.0, 2.0, 4.5, 0.0, 0.0),
    (5, 1, 5, 3, 6.0, 1.0, 0.0, 30.0, 2.0, 4.0, 0.0, 0.0),
    (5, 2, 3, 4, 7.0, 1.0, 0.0, 1000.0, 2.0, 4.5, 0.0, 0.0),
    (6, 2, N, N, 1.0, 0.0, 0.0, 5.0, N, N, N, N),
    (7, 2, 2, 2, 3.0, 0.0, 0.0, 9.0, 1.0, 1.0, 0.0, 0.0),
    (7, 2, 2, 2, 3.0, 0.0, 0.0, 9.0, 1.0, 1.0, 0.0, 0.0),
    (N, N, N, 2, 2.0, 0.0, 0.0, 4.0, N, N, N, N),
]
FLAGSHIP = [
    (2024, "DGEIP", 3, 20.0, 6.0),
    (2025, "DGEIP", 5, 30.0, 6.2),
    (2025, "DGES", 1, 20.0, N),
    (2025, "DGETP", 1, 0.0, N),
    (2025, N, 1, 1.0, N),
    (N, "DGEIP", 1, 2.0, N),
]


def landing_lines(spark, csv_text: str = EDGE_CSV, archivo_id: int = 1, crlf: bool = False, bom: bool = False):
    """The CSV text as landing lines (archivo_id, linea, texto)."""
    lines = csv_text.rstrip("\n").split("\n")
    if bom:
        lines[0] = "﻿" + lines[0]
    if crlf:
        lines = [line + "\r" for line in lines]
    rows = [(archivo_id, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "archivo_id bigint, linea bigint, texto string")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
