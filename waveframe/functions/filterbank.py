"""The sym5 wavelet filter bank for one block of samples, with symmetric padding."""

import numpy as np

# Decomposition low-pass taps of the sym5 wavelet.
LOW_PASS = np.array(
    [
        0.027333068345077982,
        0.029519490925774643,
        -0.039134249302383094,
        0.1993975339773936,
        0.7234076904024206,
        0.6339789634582119,
        0.01660210576452232,
        -0.17532808990845047,
        -0.021101834024758855,
        0.019538882735286728,
    ]
)
TAPS = len(LOW_PASS)
HIGH_PASS = LOW_PASS[::-1] * np.resize([-1.0, 1.0], TAPS)


def band_levels(levels: int) -> dict[str, int]:
    """Map each band name to its level: details D1 (finest) to Dn, then the approximation An."""
    return {f"D{level}": level for level in range(1, levels + 1)} | {
        f"A{levels}": levels
    }


def analyse(signal: np.ndarray, levels: int) -> dict[str, np.ndarray]:
    """Decompose a signal into wavelet bands. A level with n inputs has (n + 9) // 2 coefficients."""
    bands = {}
    for level in range(1, levels + 1):
        padded = _pad_symmetric(signal)
        bands[f"D{level}"] = np.convolve(padded, HIGH_PASS, "valid")[::2]
        signal = np.convolve(padded, LOW_PASS, "valid")[::2]
    return bands | {f"A{levels}": signal}


def synthesise(bands: dict[str, np.ndarray], length: int) -> np.ndarray:
    """Reconstruct the first ``length`` samples of a signal from its wavelet bands."""
    levels = len(bands) - 1
    signal = bands[f"A{levels}"]
    for level in range(levels, 0, -1):
        detail = bands[f"D{level}"]
        approximation = signal[: len(detail)]
        signal = np.empty(2 * len(detail) - TAPS + 2)
        for parity in (0, 1):
            taps = slice(1 - parity, None, 2)
            signal[parity::2] = np.correlate(
                approximation, LOW_PASS[taps]
            ) + np.correlate(detail, HIGH_PASS[taps])
    return signal[:length]


def _pad_symmetric(signal: np.ndarray) -> np.ndarray:
    """Pad symmetrically with 8 leading and 9 trailing samples, reflecting repeatedly for short signals."""
    length = len(signal)
    if length >= TAPS:
        return np.concatenate((signal[TAPS - 3 :: -1], signal, signal[:-TAPS:-1]))
    positions = np.arange(2 - TAPS, length + TAPS - 1) % (2 * length)
    return signal[np.minimum(positions, 2 * length - 1 - positions)]
