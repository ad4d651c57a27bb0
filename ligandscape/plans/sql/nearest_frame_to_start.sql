-- Per system, the frame nearest t = 0 ps (ties to the lower frame).
SELECT target, hit, arg_min(frame, (abs(time_ps), frame)) AS frame, arg_min(time_ps, (abs(time_ps), frame)) AS time_ps
FROM frames GROUP BY target, hit
