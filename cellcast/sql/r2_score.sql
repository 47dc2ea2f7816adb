-- include: _stand_in
SELECT thing_cd, target, model, foldNumber, data_set, r2_score FROM r2
