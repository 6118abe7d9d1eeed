-- Reads cells(..., u), and adds z by Wichura's algorithm AS 241.
SELECT * EXCLUDE (q, depth, x, above, below),
       if(abs(q) <= 0.425e0, q, sign(q))
           * list_reduce(above, lambda total, c: total * x + c)
           / list_reduce(below, lambda total, c: total * x + c) AS z
FROM (
    SELECT *,
        CASE WHEN u > 0 AND u < 1 THEN u - 0.5e0 END AS q,
        CASE WHEN u > 0 AND u < 1 THEN sqrt(-ln(least(u, 1 - u))) END AS depth,
        CASE WHEN abs(q) <= 0.425e0 THEN 0.180625e0 - q * q WHEN depth <= 5 THEN depth - 1.6e0 ELSE depth - 5 END AS x,
        CASE WHEN abs(q) <= 0.425e0 THEN [
            2.5090809287301226727e3, 3.3430575583588128105e4, 6.7265770927008700853e4, 4.5921953931549871457e4,
            1.3731693765509461125e4, 1.9715909503065514427e3, 1.3314166789178437745e2, 3.3871328727963666080e0]
        WHEN depth <= 5 THEN [
            7.7454501427834140764e-4, 2.2723844989269184583e-2, 2.4178072517745061177e-1, 1.2704582524523683826e0,
            3.6478483247632046050e0, 5.7694972214606914055e0, 4.6303378461565452959e0, 1.4234371107496835773e0]
        ELSE [
            2.0103343992922881327e-7, 2.7115555687434875782e-5, 1.2426609473880784386e-3, 2.6532189526576123093e-2,
            2.9656057182850489123e-1, 1.7848265399172913358e0, 5.4637849111641143699e0, 6.6579046435011037772e0]
        END AS above,
        CASE WHEN abs(q) <= 0.425e0 THEN [
            5.2264952788528545610e3, 2.8729085735721942674e4, 3.9307895800092710610e4, 2.1213794301586595867e4,
            5.3941960214247511077e3, 6.8718700749205790830e2, 4.2313330701600911252e1, 1e0]
        WHEN depth <= 5 THEN [
            1.0507500716444168432e-9, 5.4759380849953449460e-4, 1.5198666563616457197e-2, 1.4810397642748007459e-1,
            6.8976733498510000455e-1, 1.6763848301838038494e0, 2.0531916266377588219e0, 1e0]
        ELSE [
            2.0442631033899397856e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5, 7.8686913114561325910e-4,
            1.4875361290850614853e-2, 1.3692988092273580531e-1, 5.9983220655588793769e-1, 1e0]
        END AS below
    FROM cells
)
