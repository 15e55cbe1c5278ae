import numpy as np
import pytest

from somnia.functions import signal_math as sm


@pytest.mark.parametrize("n,k", [(1, 1), (250, 1), (251, 2), (375, 2), (376, 3), (1000, 7)])
def test_frame_counts(n, k):
    assert sm.frame_count(n, 250, 125) == k


def test_frames_hop_is_step_not_overlap():
    x = np.arange(1, 14, dtype=float)
    assert sm.frame_count(13, 8, 2) == 4
    assert sm.frame_count(9, 2, 4) == 3
    s = sm.frame_sum(x, 8, 4)
    expected = np.arange(1, 9) + np.arange(5, 13) + np.array([9, 10, 11, 12, 13, 0, 0, 0])
    assert np.allclose(s, expected)


def test_taper_values():
    assert np.allclose(sm.taper_weights(8, 0.5), [0, 0.5, 1, 1, 1, 1, 1, 0.5])
    w = sm.taper_weights(250, 0.25)
    assert w[0] == 0
    assert w[1] == pytest.approx(0.00252449, abs=1e-8)
    assert w[249] == pytest.approx(0.00252449, abs=1e-8)
    assert int((w == 1.0).sum()) == 187
    assert w.sum() == pytest.approx(218.750079, abs=1e-6)


def test_summed_spectrum_example():
    x = np.arange(1, 14, dtype=float)
    z = np.fft.fft(sm.frame_sum(x, 8, 4) * sm.taper_weights(8, 0.5))
    assert z[0] == pytest.approx(125)
    assert z[1] == pytest.approx(-41.849242 - 7.949747j, abs=1e-6)
    assert z[2] == pytest.approx(-12 + 9j, abs=1e-6)
    assert z[3] == pytest.approx(-12.150758 - 1.949747j, abs=1e-6)
    out = sm.channel_log_spectrum(x, 8, 4, 0.5, 4)
    assert np.allclose(out, [9.656627, 7.503597, 5.416100, 5.020206], atol=1e-6)


def test_resample_index():
    assert sm.resample_index(8, 8).tolist() == [0, 0, 0, 1, 1, 2, 2, 3]
    idx = sm.resample_index(250, 250)
    assert idx[:7].tolist() == [0, 0, 0, 1, 1, 2, 2]
    assert idx[-3:].tolist() == [123, 123, 124]
    assert (idx == 0).sum() == 3 and (idx == 124).sum() == 1


def test_out_of_phase_frames_cancel():
    t = np.arange(7625) / 125.0
    ten = sm.channel_log_spectrum(np.sin(2 * np.pi * 10 * t), 250, 125, 0.25, 250)
    power = sm.log_power(*(lambda z: (z.real, z.imag))(np.fft.fft(
        sm.frame_sum(np.sin(2 * np.pi * 10.5 * t), 250, 125) * sm.taper_weights(250, 0.25))))
    assert ten[np.nonzero(sm.resample_index(250, 250) == 20)[0][0]] == pytest.approx(17.578254, abs=1e-5)
    assert power[21] < -30


def test_all_zero_signal_is_minus_infinity():
    out = sm.channel_log_spectrum(np.zeros(1000), 250, 125, 0.25, 250)
    assert len(out) == 250 and np.all(out == -np.inf)


def test_scaling_a_signal_adds_twice_log_gain():
    rng = np.random.default_rng(3)
    x = rng.normal(size=2000)
    a = sm.channel_log_spectrum(x, 250, 125, 0.25, 250)
    b = sm.channel_log_spectrum(3.0 * x, 250, 125, 0.25, 250)
    assert np.allclose(b - a, 2 * np.log(3.0), atol=1e-9)
