SELECT row_seq, record_id, dataset_id, occurrenceID, catalogNumber, decimalLatitude, decimalLongitude, geometry,
    scientificName, aphiaid, kingdomid, phylumid, subphylumid, superclassid, classid, subclassid, superorderid, orderid,
    suborderid, infraorderid, subsectionid, superfamilyid, familyid, subfamilyid, genusid, speciesid, year, month, day,
    individualCount, eventDate, basisOfRecord, locality, occurrenceRemarks, lifeStage, typeStatus, fieldNotes, depth,
    sst, absence, modified, verbatimLabel, keywords, measurement, has_unfit_integer
FROM dump
WHERE located
